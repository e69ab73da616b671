WITH replies AS (
    SELECT *, regexp_extract(http_reply_code, '^([0-9])[0-9][0-9]$', 1) AS reply_class
    FROM records
    WHERE start_time IS NOT NULL AND http_url IS NOT NULL
)
SELECT
    usage_date,
    domain_name,
    count(*) AS hits,
    count(*) FILTER (reply_class = '2') AS successes,
    count(*) FILTER (reply_class = '3') AS redirects,
    count(*) FILTER (reply_class = '4') AS client_errors,
    count(*) FILTER (reply_class = '5') AS server_errors,
    hits - successes - redirects - client_errors - server_errors AS other_codes,
    (client_errors + server_errors) / nullif(hits - other_codes, 0) * 100 AS error_percent,
    coalesce(sum(total) FILTER (reply_class IN ('4', '5')), 0)::BIGINT AS error_tonnage
FROM replies
GROUP BY usage_date, domain_name
