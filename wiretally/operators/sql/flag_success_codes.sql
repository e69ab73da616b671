SELECT
    record_id,
    http_reply_code,
    coalesce(regexp_full_match(http_reply_code, '\+?0*2[0-9][0-9]'), false) AS is_success,
    is_2xx AS is_plain_2xx
FROM records
