WITH counts AS (
    SELECT
        loaded_at::DATE AS load_date,
        count(*) AS row_count,
        count(*) FILTER (radius_user_name IS NULL OR radius_user_name = '') AS no_subscriber,
        count(*) FILTER (http_url IS NULL OR http_url = '') AS no_url,
        count(*) FILTER (down IS NULL OR up IS NULL) AS no_bytes,
        count(*) FILTER (down < 0 OR up < 0) AS negative_bytes,
        count(*) FILTER (total > 2147483647) AS overflow,
        count(*) FILTER (
            hour IS NULL OR hour NOT BETWEEN 0 AND 23
            OR minute IS NULL OR minute NOT BETWEEN 0 AND 59
        ) AS bad_clock,
        count(*) FILTER (
            http_reply_code IS NULL OR NOT regexp_full_match(http_reply_code, '[0-9]{3}')
        ) AS bad_code,
        count(*) FILTER (
            start_time IS NULL OR end_time IS NULL OR end_time < start_time
        ) AS bad_times,
        count(*) - count(DISTINCT record_id) AS repeated_id
    FROM records
    GROUP BY ALL
)
SELECT
    load_date, check_name, row_count, failed_rows, failed_rows / row_count * 100 AS failed_percent
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (load_date, row_count))
    INTO NAME check_name VALUE failed_rows
)
