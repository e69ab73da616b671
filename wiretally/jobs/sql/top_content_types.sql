WITH pairs AS (
    SELECT DISTINCT hour, minute, radius_user_name, down, up, content_type, category
    FROM records JOIN lookup_rows USING (content_type)
    WHERE hour IS NOT NULL AND minute IS NOT NULL AND radius_user_name IS NOT NULL
),
ranks AS (
    SELECT
        hour,
        minute,
        radius_user_name,
        category,
        dense_rank() OVER (subscriber_minute ORDER BY sum(down) DESC) AS down_rank,
        dense_rank() OVER (subscriber_minute ORDER BY sum(up) DESC) AS up_rank,
        dense_rank() OVER (subscriber_minute ORDER BY sum(down + up) DESC) AS total_rank
    FROM pairs
    GROUP BY hour, minute, radius_user_name, category
    WINDOW subscriber_minute AS (PARTITION BY hour, minute, radius_user_name)
)
SELECT
    hour,
    minute,
    radius_user_name,
    list_sort(list_distinct(list(category) FILTER (down_rank <= 5)))
        AS max_sum_transaction_downlink_bytes,
    list_sort(list_distinct(list(category) FILTER (up_rank <= 5)))
        AS max_sum_transaction_uplink_bytes,
    list_sort(list_distinct(list(category) FILTER (total_rank <= 5)))
        AS max_sum_transaction_total_bytes
FROM ranks
GROUP BY ALL
