SELECT radius_user_name, list_sort(list_distinct(list(category))) AS categories
FROM records JOIN lookup_rows USING (content_type)
GROUP BY ALL
