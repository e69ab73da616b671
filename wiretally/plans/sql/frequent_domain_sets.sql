WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY radius_user_name, usage_date) AS basket, domain_name
    FROM records
    WHERE domain_name <> '' AND start_time IS NOT NULL AND radius_user_name IS NOT NULL
),
singles AS (
    SELECT domain_name, list(basket) AS holders, (SELECT max(basket) FROM items) AS all_baskets
    FROM items
    GROUP BY domain_name
    HAVING count(*) >= 5 AND count(*) * 50 >= (SELECT max(basket) FROM items)
),
-- Each frequent set grows by every frequent domain that sorts after its last one.
sets (domains, holders, all_baskets) AS (
    SELECT [domain_name], holders, all_baskets FROM singles
    UNION ALL
    SELECT
        list_append(domains, domain_name),
        list_intersect(sets.holders, singles.holders) AS common,
        sets.all_baskets
    FROM sets JOIN singles ON domain_name > domains[-1]
    WHERE len(common) >= 5 AND len(common) * 50 >= sets.all_baskets
)
SELECT
    array_to_string(domains, '/') AS domain_set,
    len(domains)::INTEGER AS set_size,
    len(holders) AS baskets,
    len(holders) / all_baskets AS support
FROM sets
WHERE len(domains) > 1
