WITH daily AS (
    SELECT usage_date, domain_name, count(*) AS hits
    FROM records
    WHERE domain_name <> '' AND start_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(yesterday.hits, 0) AS previous_hits
    FROM daily AS today LEFT JOIN daily AS yesterday
        ON yesterday.domain_name = today.domain_name AND yesterday.usage_date = today.usage_date - 1
    WHERE today.usage_date - 1 IN (SELECT usage_date FROM daily)
)
SELECT
    *,
    (hits - previous_hits) / nullif(previous_hits, 0) * 100 AS growth_percent,
    row_number() OVER (
        PARTITION BY usage_date ORDER BY hits - previous_hits DESC, domain_name
    )::INTEGER AS trend_rank
FROM compared
WHERE hits > previous_hits
QUALIFY trend_rank <= 20
