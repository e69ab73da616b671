WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY radius_user_name) AS size FROM audiences QUALIFY size >= 6
)
SELECT
    a.radius_user_name AS subscriber_a,
    b.radius_user_name AS subscriber_b,
    count(*) AS shared_domains,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b
    ON a.domain_name = b.domain_name AND a.radius_user_name < b.radius_user_name
GROUP BY subscriber_a, subscriber_b, a.size, b.size
HAVING jaccard >= 0.5
