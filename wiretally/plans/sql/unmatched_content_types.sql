SELECT
    content_type,
    count(*) AS hits,
    sum(total)::BIGINT AS tonnage,
    count(DISTINCT http_content_type) AS spellings,
    trim(content_type, ' ') IN (SELECT content_type FROM lookup_rows) AS matches_if_trimmed
FROM records ANTI JOIN lookup_rows USING (content_type)
WHERE content_type IS NOT NULL
GROUP BY content_type
