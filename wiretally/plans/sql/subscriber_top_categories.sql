WITH amounts AS (
    SELECT
        radius_user_name,
        unnest(['hits', 'downlink', 'uplink']) AS measure,
        category,
        unnest([count(*), sum(down), sum(up)])::BIGINT AS amount
    FROM category_records
    WHERE radius_user_name IS NOT NULL
    GROUP BY radius_user_name, category
)
SELECT
    *,
    dense_rank() OVER (PARTITION BY radius_user_name, measure ORDER BY amount DESC)::INTEGER
        AS category_rank
FROM amounts
QUALIFY category_rank <= 5
