SELECT
    record_id,
    transaction_downlink_bytes,
    transaction_uplink_bytes,
    total AS transaction_total_bytes
FROM records
