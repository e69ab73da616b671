WITH winners AS (
    SELECT record_id, radius_user_name, typed_start, typed_down, typed_up
    FROM staged_lines
    WHERE typed_start IS NOT NULL
        AND (transaction_downlink_bytes IS NULL OR typed_down IS NOT NULL)
        AND (transaction_uplink_bytes IS NULL OR typed_up IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT
    record_id,
    radius_user_name,
    start_time,
    transaction_downlink_bytes,
    transaction_uplink_bytes,
    'kept' AS outcome
FROM edr ANTI JOIN winners USING (record_id)
UNION ALL
SELECT winners.*, 'updated' FROM winners JOIN edr USING (record_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN edr USING (record_id)
