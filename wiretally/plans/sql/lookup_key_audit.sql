WITH keys AS (
    SELECT content_type, count(*) AS listings, count(DISTINCT category) AS categories
    FROM content_types
    GROUP BY ALL
),
traffic AS (
    SELECT keys.*, count(record_id) AS hits, coalesce(sum(total), 0)::BIGINT AS tonnage
    FROM keys LEFT JOIN (FROM records WHERE content_type <> '') USING (content_type)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN content_type IS NULL OR content_type = '' THEN 'blank'
        WHEN categories = 0 THEN 'no_category'
        WHEN categories > 1 THEN 'conflict'
        WHEN listings > 1 THEN 'repeated'
        WHEN hits = 0 THEN 'unused'
        ELSE 'ok'
    END AS status
FROM traffic
