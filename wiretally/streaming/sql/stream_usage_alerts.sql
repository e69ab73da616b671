WITH known AS (
    SELECT
        *,
        sum(total) OVER (PARTITION BY radius_user_name, usage_date ORDER BY loaded_at) AS usage
    FROM records
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL AND total > 0
)
SELECT radius_user_name, usage_date, threshold_bytes, min(loaded_at) AS alerted_at
FROM (SELECT *, unnest([5000000, 20000000, 100000000])::BIGINT AS threshold_bytes FROM known)
WHERE usage >= threshold_bytes
GROUP BY ALL
