WITH taken AS (
    SELECT 'domain_tonnage' AS report, hour, total, is_2xx AND http_url IS NOT NULL AS is_taken
    FROM records
    UNION ALL
    SELECT
        'content_share',
        hour,
        total,
        http_url IS NOT NULL AND content_type IN (SELECT content_type FROM lookup_rows)
    FROM records
    UNION ALL
    SELECT 'gateway_tonnage', hour, total, ggsn_ip IN (SELECT ggsn_ip FROM listings) FROM records
),
reported AS (
    SELECT 'domain_tonnage' AS report, hour, total AS tonnage
    FROM records
    WHERE is_2xx AND http_url IS NOT NULL
    UNION ALL
    SELECT 'content_share', hour, down + up
    FROM (
        SELECT DISTINCT hour, minute, down, up, domain_name, content_type, category
        FROM records JOIN lookup_rows USING (content_type)
        WHERE http_url IS NOT NULL
    )
    UNION ALL
    SELECT 'gateway_tonnage', hour, total FROM records JOIN listings USING (ggsn_ip)
)
SELECT
    report,
    hour,
    coalesce(sum(total), 0)::BIGINT AS input_tonnage,
    coalesce(sum(total) FILTER (is_taken IS NOT TRUE), 0)::BIGINT AS dropped_tonnage,
    coalesce(sum(tonnage), 0)::BIGINT AS report_tonnage,
    report_tonnage + dropped_tonnage - input_tonnage AS distortion
FROM (FROM taken UNION ALL BY NAME FROM reported)
GROUP BY report, hour
