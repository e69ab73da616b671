WITH shares AS (
    SELECT hour, minute, category, sum(total)::BIGINT AS tonnage
    FROM records LEFT JOIN type_categories USING (content_type)
    GROUP BY ALL
),
network AS (
    SELECT hour, minute, sum(total) AS overall FROM records GROUP BY ALL
)
SELECT shares.*, tonnage / nullif(overall, 0) * 100 AS percent_overall
FROM shares JOIN network
    ON shares.hour IS NOT DISTINCT FROM network.hour
    AND shares.minute IS NOT DISTINCT FROM network.minute
