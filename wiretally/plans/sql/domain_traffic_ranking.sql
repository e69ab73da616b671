WITH domains AS (
    SELECT domain_name, sum(total)::BIGINT AS tonnage
    FROM records
    WHERE domain_name <> '' AND total > 0
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER so_far AS domain_position,
    sum(tonnage) OVER so_far / sum(tonnage) OVER () * 100 AS cumulative_percent,
    (sum(tonnage) OVER so_far - tonnage) * 5 < sum(tonnage) OVER () * 4 AS in_top_80
FROM domains
WINDOW so_far AS (ORDER BY tonnage DESC, domain_name)
