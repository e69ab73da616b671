WITH steps AS (
    SELECT
        radius_user_name,
        lag(ggsn_name) OVER in_order AS from_gateway,
        ggsn_name AS to_gateway,
        start_time - lag(start_time) OVER in_order AS pause
    FROM edr JOIN (
        SELECT ggsn_ip, min(ggsn_name) AS ggsn_name FROM gateway_addresses GROUP BY ALL
    ) USING (ggsn_ip)
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY radius_user_name ORDER BY start_time, record_id, ggsn_name)
)
SELECT from_gateway, to_gateway, count(*) AS moves, count(DISTINCT radius_user_name) AS subscribers
FROM steps
WHERE from_gateway <> to_gateway AND pause <= INTERVAL 1800 SECONDS
GROUP BY ALL
