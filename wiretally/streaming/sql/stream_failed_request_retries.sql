WITH attempts AS (
    FROM records
    WHERE radius_user_name IS NOT NULL
        AND http_url IS NOT NULL
        AND loaded_at BETWEEN start_time AND start_time + INTERVAL 2 HOURS
)
SELECT
    failure.record_id,
    failure.radius_user_name,
    failure.http_url,
    failure.start_time AS failed_at,
    min(success.start_time) AS recovered_at
FROM attempts AS failure LEFT JOIN (FROM attempts WHERE is_2xx) AS success
    ON success.radius_user_name = failure.radius_user_name
    AND success.http_url = failure.http_url
    AND success.start_time BETWEEN failure.start_time AND failure.start_time + INTERVAL 60 SECONDS
WHERE regexp_full_match(failure.http_reply_code, '5[0-9][0-9]')
GROUP BY ALL
