WITH banded AS (
    SELECT
        sum(total)::BIGINT AS usage,
        ceil(100 * row_number() OVER (ORDER BY sum(total) DESC) / count(*) OVER ())::INTEGER AS band
    FROM records
    WHERE radius_user_name IS NOT NULL AND total > 0
    GROUP BY radius_user_name
)
SELECT
    band,
    count(*) AS subscribers,
    min(usage) AS min_usage,
    max(usage) AS max_usage,
    sum(usage)::BIGINT AS tonnage,
    sum(tonnage) OVER (ORDER BY band) / sum(tonnage) OVER () * 100 AS cumulative_percent
FROM banded
GROUP BY band
