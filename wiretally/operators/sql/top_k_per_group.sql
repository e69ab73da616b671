SELECT hour, list_sort(list_distinct(list(radius_user_name))) AS by_uplink
FROM (
    SELECT hour, radius_user_name
    FROM records
    GROUP BY hour, radius_user_name
    QUALIFY dense_rank() OVER (PARTITION BY hour ORDER BY sum(up) DESC) <= 10
)
GROUP BY ALL
