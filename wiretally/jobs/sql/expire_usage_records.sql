SELECT
    coalesce(start_time, loaded_at)::DATE AS usage_date,
    domain_name,
    ggsn_ip,
    if(coalesce(start_time, loaded_at) < DATE '2024-01-01', 'summary', 'detail') AS tier,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage
FROM records
GROUP BY 1, 2, 3, 4
