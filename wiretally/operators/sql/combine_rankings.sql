SELECT
    hour,
    list_sort(list_distinct(list(radius_user_name) FILTER (down_rank <= 3))) AS by_downlink,
    list_sort(list_distinct(list(radius_user_name) FILTER (up_rank <= 3))) AS by_uplink
FROM (
    SELECT
        hour,
        radius_user_name,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(down) DESC) AS down_rank,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(up) DESC) AS up_rank
    FROM records
    WHERE hour IS NOT NULL
    GROUP BY hour, radius_user_name
)
GROUP BY ALL
