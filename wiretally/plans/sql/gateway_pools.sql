WITH RECURSIVE reachable (ggsn_name, other) AS (
    SELECT ggsn_name, ggsn_name FROM gateways WHERE ggsn_name IS NOT NULL
    UNION
    SELECT reachable.ggsn_name, b.ggsn_name
    FROM reachable
    JOIN gateway_addresses AS a ON a.ggsn_name = reachable.other
    JOIN gateway_addresses AS b ON b.ggsn_ip = a.ggsn_ip
),
pools AS (
    SELECT ggsn_name, min(other) AS pool_name, list_sort(list(DISTINCT other)) AS members
    FROM reachable
    GROUP BY ALL
),
pool_addresses AS (
    SELECT DISTINCT pool_name, members, ggsn_ip
    FROM pools LEFT JOIN gateway_addresses USING (ggsn_name)
)
SELECT
    pool_name,
    members,
    count(DISTINCT ggsn_ip) AS addresses,
    count(record_id) AS hits,
    coalesce(sum(total), 0)::BIGINT AS tonnage
FROM pool_addresses LEFT JOIN records USING (ggsn_ip)
GROUP BY ALL
