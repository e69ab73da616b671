WITH minutes AS (
    SELECT
        ggsn_name,
        usage_date,
        minute_start,
        sum(total) AS tonnage,
        sum(sum(total)) OVER (PARTITION BY ggsn_name, usage_date)::BIGINT AS day_tonnage
    FROM gateway_records
    WHERE start_time IS NOT NULL AND total > 0
    GROUP BY ggsn_name, usage_date, minute_start
),
windows AS (
    SELECT
        ggsn_name,
        usage_date,
        minute_start - to_minutes(back) AS busy_start,
        sum(tonnage)::BIGINT AS busy_tonnage,
        day_tonnage
    FROM (SELECT *, unnest(range(60)) AS back FROM minutes)
    GROUP BY ALL
)
SELECT *, busy_tonnage / day_tonnage * 100 AS busy_percent
FROM windows
WHERE busy_start BETWEEN usage_date AND usage_date + INTERVAL 23 HOURS
QUALIFY row_number() OVER (
    PARTITION BY ggsn_name, usage_date ORDER BY busy_tonnage DESC, busy_start
) = 1
