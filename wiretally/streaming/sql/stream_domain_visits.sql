WITH paused AS (
    SELECT *, start_time - lag(start_time) OVER in_order AS pause
    FROM records
    WHERE domain_name <> ''
        AND radius_user_name IS NOT NULL
        AND loaded_at BETWEEN start_time AND start_time + INTERVAL 2 HOURS
    WINDOW in_order AS (PARTITION BY radius_user_name, domain_name ORDER BY start_time)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER so_far AS visit
    FROM paused
    WINDOW so_far AS (PARTITION BY radius_user_name, domain_name ORDER BY start_time)
)
SELECT
    radius_user_name,
    domain_name,
    min(start_time) AS visit_start,
    max(start_time) AS visit_end,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage
FROM numbered
GROUP BY radius_user_name, domain_name, visit
