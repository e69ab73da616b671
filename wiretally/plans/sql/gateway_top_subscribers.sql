WITH sums AS (
    SELECT
        usage_date,
        ggsn_name,
        radius_user_name,
        sum(total)::BIGINT AS tonnage,
        sum(sum(total)) OVER (PARTITION BY usage_date, ggsn_name) AS gateway_tonnage
    FROM gateway_records
    WHERE start_time IS NOT NULL AND total IS NOT NULL
    GROUP BY usage_date, ggsn_name, radius_user_name
)
SELECT
    * EXCLUDE (gateway_tonnage),
    dense_rank() OVER (PARTITION BY usage_date, ggsn_name ORDER BY tonnage DESC)::INTEGER
        AS subscriber_rank,
    tonnage / nullif(gateway_tonnage, 0) * 100 AS percent_of_gateway
FROM sums
WHERE radius_user_name IS NOT NULL
QUALIFY subscriber_rank <= 10
