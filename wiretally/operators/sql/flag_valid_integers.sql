SELECT
    line_id,
    typed_down IS NOT NULL AS downlink_is_int,
    typed_up IS NOT NULL AS uplink_is_int,
    typed_code IS NOT NULL AS reply_code_is_int
FROM staged_lines
