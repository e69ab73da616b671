WITH addresses AS (
    SELECT
        ggsn_ip,
        count(*) - count(record_id) AS listings,
        count(DISTINCT ggsn_name) AS gateway_count,
        count(record_id) AS hits,
        coalesce(sum(total), 0)::BIGINT AS tonnage
    FROM (FROM listings UNION ALL BY NAME FROM records)
    WHERE ggsn_ip IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN listings = 0 THEN 'unknown'
        WHEN gateway_count > 1 THEN 'shared'
        WHEN listings > 1 THEN 'repeated'
        WHEN hits = 0 THEN 'unused'
        ELSE 'ok'
    END AS status
FROM addresses
