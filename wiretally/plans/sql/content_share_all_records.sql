WITH sums AS (
    SELECT hour, minute, domain_name, category, sum(total)::BIGINT AS tonnage
    FROM records JOIN (SELECT DISTINCT * FROM lookup_rows) USING (content_type)
    WHERE http_url IS NOT NULL
    GROUP BY ALL
)
SELECT
    * RENAME (category AS http_content_type),
    tonnage / nullif(sum(tonnage) OVER domain_minute, 0) * 100 AS percent_tonnage
FROM sums
WINDOW domain_minute AS (PARTITION BY hour, minute, domain_name)
