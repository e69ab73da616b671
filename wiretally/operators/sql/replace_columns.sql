SELECT record_id, category AS http_content_type
FROM records JOIN (SELECT DISTINCT * FROM lookup_rows) USING (content_type)
