SELECT
    usage_date, hour, minute, domain_name, sum(total)::BIGINT AS tonnage, count(*) AS url_hits_count
FROM records
WHERE is_2xx AND http_url IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
