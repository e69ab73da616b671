WITH amounts AS (
    SELECT
        hour_start,
        unnest(['downlink', 'uplink', 'total']) AS measure,
        radius_user_name,
        unnest([sum(down), sum(up), sum(total)])::BIGINT AS amount
    FROM records
    WHERE start_time IS NOT NULL
    GROUP BY hour_start, radius_user_name
)
SELECT
    *,
    dense_rank() OVER (PARTITION BY hour_start, measure ORDER BY amount DESC)::INTEGER
        AS subscriber_rank
FROM amounts
QUALIFY subscriber_rank <= 10 AND radius_user_name IS NOT NULL
