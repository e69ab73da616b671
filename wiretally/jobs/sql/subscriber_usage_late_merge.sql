SELECT
    usage_date,
    radius_user_name,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage,
    count(DISTINCT loaded_at::DATE) AS loads,
    max(loaded_at::DATE) AS last_load_date
FROM records
WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
GROUP BY ALL
