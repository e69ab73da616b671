SELECT
    year(start_time)::INTEGER AS usage_year,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    sum(down)::BIGINT AS downlink_bytes,
    sum(up)::BIGINT AS uplink_bytes
FROM records
GROUP BY ALL
