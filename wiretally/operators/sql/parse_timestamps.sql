SELECT
    edr_staging.* EXCLUDE (start_time, end_time), typed_start AS start_time, typed_end AS end_time
FROM edr_staging JOIN staged_lines USING (line_id)
