WITH changes AS (
    SELECT DISTINCT content_type, category, file_id AS source_file_id
    FROM delivered_lines
    WHERE content_type IS NOT NULL AND category IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY content_type ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT * FROM changes
UNION
SELECT content_type, category, NULL FROM lookup_rows ANTI JOIN changes USING (content_type)
