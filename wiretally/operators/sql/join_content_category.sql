SELECT record_id, content_type, category
FROM records JOIN (SELECT DISTINCT * FROM lookup_rows) USING (content_type)
