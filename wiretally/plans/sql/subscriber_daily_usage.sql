WITH taken AS (
    SELECT
        *,
        coalesce(sum(total) OVER (PARTITION BY radius_user_name, usage_date, domain_name), 0)
            AS domain_tonnage
    FROM records
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
)
SELECT
    radius_user_name,
    usage_date,
    coalesce(sum(down), 0)::BIGINT AS downlink_bytes,
    coalesce(sum(up), 0)::BIGINT AS uplink_bytes,
    coalesce(sum(total), 0)::BIGINT AS tonnage,
    sum(tonnage) OVER (PARTITION BY radius_user_name ORDER BY usage_date)::BIGINT
        AS running_tonnage,
    count(DISTINCT minute_start) AS active_minutes,
    count(DISTINCT nullif(domain_name, '')) AS domains,
    first(domain_name ORDER BY domain_tonnage DESC, domain_name) FILTER (domain_name <> '')
        AS top_domain
FROM taken
GROUP BY radius_user_name, usage_date
