WITH objects AS (
    SELECT domain_name, usage_date, http_url, down, count(DISTINCT record_id) AS requests
    FROM records
    WHERE domain_name <> '' AND start_time IS NOT NULL AND http_reply_code = '200' AND down > 0
    GROUP BY ALL
)
SELECT
    domain_name,
    count(*) AS objects,
    sum(requests)::BIGINT AS downloads,
    sum(requests * down)::BIGINT AS downlink_bytes,
    sum((requests - 1) * down)::BIGINT AS saved_bytes,
    saved_bytes / downlink_bytes * 100 AS saved_percent
FROM objects
GROUP BY domain_name
