SELECT record_id, http_url, http_content_type
FROM edr
WHERE http_url IS NOT NULL AND http_content_type IS NOT NULL
