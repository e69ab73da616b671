WITH ranks AS (
    SELECT
        hour_start,
        radius_user_name,
        max(loaded_at::DATE) AS last_load_date,
        dense_rank() OVER (PARTITION BY hour_start ORDER BY sum(total) DESC) AS total_rank
    FROM records
    WHERE start_time IS NOT NULL
    GROUP BY hour_start, radius_user_name
)
SELECT
    hour_start,
    list_sort(list_distinct(list(radius_user_name) FILTER (total_rank <= 10))) AS top_by_total,
    max(last_load_date) = (SELECT max(loaded_at::DATE) FROM edr) AS refreshed
FROM ranks
GROUP BY hour_start
