SELECT
    ggsn_name,
    lag(minute_start) OVER (PARTITION BY ggsn_name ORDER BY minute_start) + INTERVAL 1 MINUTE
        AS silent_from,
    minute_start AS silent_until,
    date_diff('minute', silent_from, silent_until) AS silent_minutes
FROM gateway_records
WHERE start_time IS NOT NULL
QUALIFY silent_minutes >= 30
