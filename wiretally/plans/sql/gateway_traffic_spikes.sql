WITH hours AS (
    SELECT ggsn_name, hour_start, count(*) AS hits
    FROM gateway_records
    WHERE start_time IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        latest.*,
        sum(earlier.hits) AS total,
        24 * sum(earlier.hits * earlier.hits) - total * total AS scaled_variance
    FROM hours AS latest JOIN hours AS earlier
        ON earlier.ggsn_name = latest.ggsn_name
        AND date_diff('hour', earlier.hour_start, latest.hour_start) BETWEEN 1 AND 24
    GROUP BY latest.ggsn_name, latest.hour_start, latest.hits
)
SELECT
    ggsn_name,
    hour_start,
    hits,
    total / 24 AS baseline_mean,
    sqrt(scaled_variance) / 24 AS baseline_stddev
FROM baselines
WHERE 24 * hits - total > 3 * sqrt(scaled_variance)
