WITH ranks AS (
    SELECT
        hour,
        radius_user_name AS name,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(down) DESC) AS down_rank,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(up) DESC) AS up_rank,
        dense_rank() OVER (PARTITION BY hour ORDER BY sum(total) DESC) AS total_rank
    FROM records
    WHERE hour IS NOT NULL
    GROUP BY hour, radius_user_name
)
SELECT
    hour,
    list_sort(list_distinct(list(name) FILTER (down_rank <= 10)))
        AS max_sum_transaction_downlink_bytes,
    list_sort(list_distinct(list(name) FILTER (up_rank <= 10)))
        AS max_sum_transaction_uplink_bytes,
    list_sort(list_distinct(list(name) FILTER (total_rank <= 10)))
        AS max_sum_transaction_total_bytes
FROM ranks
GROUP BY ALL
