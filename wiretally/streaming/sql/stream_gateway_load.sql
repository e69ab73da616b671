SELECT
    ggsn_name,
    time_bucket(INTERVAL 5 MINUTES, start_time) - to_minutes(back) AS window_start,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM gateway_records)
WHERE loaded_at BETWEEN start_time AND start_time + INTERVAL 2 HOURS
GROUP BY ALL
