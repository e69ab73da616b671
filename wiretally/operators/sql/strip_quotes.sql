SELECT record_id, regexp_replace(http_content_type, '^"|"$', '', 'g') AS http_content_type FROM edr
