WITH requests AS (
    SELECT
        regexp_replace(trim(http_url, ' '), '^[A-Za-z]+://', '') AS without_scheme,
        regexp_extract(without_scheme, '^[^/?#]*') AS authority,
        regexp_extract(authority, '[^@]*$') AS host_and_port,
        lower(regexp_replace(regexp_replace(host_and_port, ':[0-9]*$', ''), '\.$', '')) AS host,
        total
    FROM records
),
hosts AS (
    SELECT
        host,
        CASE
            WHEN host LIKE '[%' OR regexp_full_match(host, '[0-9.]*|[^.]*') THEN host
            ELSE regexp_extract(host, '[^.]*\.[^.]*$')
        END AS site,
        count(*) AS hits,
        coalesce(sum(total), 0)::BIGINT AS tonnage
    FROM requests
    WHERE host <> ''
    GROUP BY host
)
SELECT *, tonnage / nullif(sum(tonnage) OVER (PARTITION BY site), 0) * 100 AS percent_of_site
FROM hosts
