WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM records
),
pairs AS (
    SELECT row_id, radius_user_name, total, ggsn_name, category
    FROM numbered JOIN gateway_addresses USING (ggsn_ip) JOIN type_categories USING (content_type)
),
memberships AS (
    SELECT 'both' AS grain, * FROM pairs
    UNION SELECT 'gateway', * REPLACE (NULL AS category) FROM pairs
    UNION SELECT 'category', * REPLACE (NULL AS ggsn_name) FROM pairs
    UNION SELECT 'all', * REPLACE (NULL AS ggsn_name, NULL AS category) FROM pairs
)
SELECT
    grain,
    ggsn_name,
    category,
    count(*) AS hits,
    count(DISTINCT radius_user_name) AS subscribers,
    sum(total)::BIGINT AS tonnage
FROM memberships
GROUP BY ALL
