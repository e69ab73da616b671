SELECT DISTINCT
    hour,
    minute,
    radius_user_name,
    content_type,
    transaction_downlink_bytes,
    transaction_uplink_bytes
FROM records
WHERE content_type IS NOT NULL
