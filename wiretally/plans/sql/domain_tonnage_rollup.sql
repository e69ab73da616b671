SELECT
    CASE grouping(usage_date, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END
        AS grain,
    coalesce(hour_start, usage_date::TIMESTAMP) AS period_start,
    domain_name,
    sum(total)::BIGINT AS tonnage,
    count(*) AS url_hits_count,
    count(DISTINCT radius_user_name) AS subscribers
FROM records
WHERE is_2xx AND http_url IS NOT NULL AND start_time IS NOT NULL
GROUP BY domain_name, ROLLUP (usage_date, hour_start)
