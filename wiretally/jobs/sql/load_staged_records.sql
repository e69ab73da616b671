WITH checked AS (
    SELECT
        *,
        CASE
            WHEN typed_start IS NULL THEN 'start_time'
            WHEN end_time IS NOT NULL AND typed_end IS NULL THEN 'end_time'
            WHEN transaction_downlink_bytes IS NOT NULL AND typed_down IS NULL THEN 'downlink'
            WHEN transaction_uplink_bytes IS NOT NULL AND typed_up IS NULL THEN 'uplink'
        END AS reject_reason
    FROM staged_lines
)
SELECT line_id, record_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
UNION ALL BY NAME
SELECT
    line_id,
    record_id,
    typed_start AS start_time,
    typed_end AS end_time,
    hour(typed_start)::INTEGER AS hour,
    minute(typed_start)::INTEGER AS minute,
    typed_down AS transaction_downlink_bytes,
    typed_up AS transaction_uplink_bytes
FROM checked
WHERE reject_reason IS NULL
