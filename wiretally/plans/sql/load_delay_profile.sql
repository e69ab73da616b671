WITH delays AS (
    SELECT ggsn_ip, floor((epoch_us(loaded_at) - epoch_us(end_time)) / 1e6)::BIGINT AS delay
    FROM edr
    WHERE end_time IS NOT NULL
)
SELECT
    ggsn_ip,
    count(*) AS row_count,
    list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_seconds,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (delay > 3600) AS late_rows
FROM delays
GROUP BY ALL
