WITH transfers AS (
    SELECT
        ggsn_name,
        usage_date,
        unnest(['downlink', 'uplink']) AS direction,
        (hour(start_time) * 60 + minute(start_time)) // 5 AS slot,
        unnest([down, up]) AS bytes
    FROM gateway_records
    WHERE start_time IS NOT NULL
),
slots AS (
    SELECT *, unnest(range(288)) AS slot
    FROM (SELECT DISTINCT ggsn_name, usage_date, direction FROM transfers)
),
rates AS (
    SELECT slots.*, coalesce(sum(bytes) FILTER (bytes > 0), 0) * 8 / 300 AS rate
    FROM slots LEFT JOIN transfers USING (ggsn_name, usage_date, direction, slot)
    GROUP BY ALL
)
SELECT
    ggsn_name,
    usage_date,
    direction,
    list_sort(list(rate))[274] AS p95_bps,
    max(rate) AS peak_bps,
    avg(rate) AS mean_bps
FROM rates
GROUP BY ALL
