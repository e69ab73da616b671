SELECT
    hour,
    radius_user_name,
    sum(down)::BIGINT AS sum_transaction_downlink_bytes,
    sum(up)::BIGINT AS sum_transaction_uplink_bytes
FROM records
GROUP BY ALL
