WITH paused AS (
    SELECT
        *,
        start_time - lag(start_time) OVER (PARTITION BY radius_user_name ORDER BY start_time)
            AS pause
    FROM records
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 1800 SECONDS)
            OVER (PARTITION BY radius_user_name ORDER BY start_time) AS session
    FROM paused
)
SELECT
    radius_user_name,
    min(start_time) AS session_start,
    max(start_time) AS session_end,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage,
    count(DISTINCT nullif(domain_name, '')) AS domains,
    first(domain_name ORDER BY start_time, record_id, domain_name) FILTER (domain_name <> '')
        AS entry_domain
FROM numbered
GROUP BY radius_user_name, session
