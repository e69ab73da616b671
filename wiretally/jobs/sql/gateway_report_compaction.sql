SELECT
    hour,
    minute,
    ggsn_name,
    sum(total)::BIGINT AS tonnage,
    count(DISTINCT loaded_at::DATE) AS merged_rows
FROM records JOIN listings USING (ggsn_ip)
GROUP BY ALL
