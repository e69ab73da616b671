WITH RECURSIVE links AS (
    SELECT unnest([domain_a, domain_b]) AS source, unnest([domain_b, domain_a]) AS target
    FROM domain_pairs
    WHERE shared_subscribers >= 5 AND jaccard >= 0.3
),
reachable (domain_name, other) AS (
    SELECT DISTINCT domain_name, domain_name FROM audiences
    UNION
    SELECT domain_name, target FROM reachable JOIN links ON source = other
),
members AS (
    SELECT domain_name, min(other) AS cluster_name FROM reachable GROUP BY ALL
),
clusters AS (
    SELECT
        cluster_name,
        count(DISTINCT domain_name) AS cluster_size,
        count(DISTINCT radius_user_name) AS cluster_audience
    FROM members JOIN audiences USING (domain_name)
    GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_name)
