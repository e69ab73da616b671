SELECT record_id, regexp_extract(lower(http_content_type), '^[^;]*') AS http_content_type FROM edr
