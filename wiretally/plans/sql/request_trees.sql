WITH RECURSIVE taken AS (
    SELECT *, row_number() OVER (ORDER BY start_time, request_id) AS place
    FROM proxy_requests
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
),
parents AS (
    SELECT child.request_id, arg_max(page.request_id, page.place) AS parent_id
    FROM taken AS child JOIN taken AS page
        ON child.radius_user_name = page.radius_user_name AND child.http_referer = page.http_url
    WHERE child.http_referer <> ''
        AND page.place < child.place
        AND child.start_time <= page.start_time + INTERVAL 1800 SECOND
    GROUP BY child.request_id
),
trees AS (
    SELECT request_id, request_id AS root_id, http_url AS root_url, 0::BIGINT AS depth
    FROM taken ANTI JOIN parents USING (request_id)
    UNION ALL
    SELECT parents.request_id, root_id, root_url, depth + 1
    FROM trees JOIN parents ON parent_id = trees.request_id
)
SELECT
    root_id,
    radius_user_name,
    root_url,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(*) AS hits,
    max(depth) AS depth,
    sum(transaction_downlink_bytes::BIGINT + transaction_uplink_bytes)::BIGINT AS tonnage
FROM trees JOIN taken USING (request_id)
GROUP BY root_id, radius_user_name, root_url
