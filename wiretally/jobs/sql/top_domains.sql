WITH ranks AS (
    SELECT
        hour,
        domain_name,
        sum(total)::BIGINT AS tonnage,
        count(*) AS url_hits_count,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(total) DESC)::INTEGER AS by_tonnage,
        dense_rank() OVER (PARTITION BY hour ORDER BY count(*) DESC)::INTEGER AS by_hits
    FROM records
    WHERE is_2xx AND hour IS NOT NULL AND domain_name <> ''
    GROUP BY hour, domain_name
)
SELECT
    * EXCLUDE (by_tonnage, by_hits),
    CASE WHEN by_tonnage <= 10 THEN by_tonnage END AS tonnage_rank,
    CASE WHEN by_hits <= 10 THEN by_hits END AS hits_rank
FROM ranks
WHERE least(by_tonnage, by_hits) <= 10
