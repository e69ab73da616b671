SELECT
    record_id,
    domain_name,
    content_type,
    coalesce(categories, []) AS categories,
    coalesce(ggsn_names, []) AS ggsn_names,
    total AS transaction_total_bytes
FROM records
LEFT JOIN (
    SELECT content_type, list_sort(list(category)) AS categories FROM type_categories GROUP BY ALL
) USING (content_type)
LEFT JOIN (
    SELECT ggsn_ip, list_sort(list(ggsn_name)) AS ggsn_names FROM gateway_addresses GROUP BY ALL
) USING (ggsn_ip)
