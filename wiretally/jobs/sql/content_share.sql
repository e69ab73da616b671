WITH pairs AS (
    SELECT DISTINCT hour, minute, down, up, domain_name, content_type, category
    FROM records JOIN lookup_rows USING (content_type)
    WHERE http_url IS NOT NULL
),
sums AS (
    SELECT
        hour, minute, domain_name, category AS http_content_type, sum(down + up)::BIGINT AS tonnage
    FROM pairs
    GROUP BY ALL
)
SELECT *, tonnage / nullif(sum(tonnage) OVER domain_minute, 0) * 100 AS percent_tonnage
FROM sums
WINDOW domain_minute AS (PARTITION BY hour, minute, domain_name)
