SELECT file_id, content_type, category FROM delivered_lines
