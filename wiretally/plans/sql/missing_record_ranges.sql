WITH ids AS (SELECT record_id, min(loaded_at) AS came FROM edr GROUP BY record_id),
gaps AS (
    SELECT
        load_date,
        record_id + 1 AS first_missing,
        lead(record_id) OVER (PARTITION BY load_date ORDER BY record_id) - 1 AS last_missing
    FROM (SELECT DISTINCT loaded_at::DATE AS load_date FROM edr) JOIN ids ON came::DATE <= load_date
    QUALIFY first_missing <= last_missing
)
SELECT
    load_date,
    first_missing,
    last_missing,
    count(came) AS arrived_later,
    CASE WHEN count(came) = last_missing - first_missing + 1 THEN max(came) END AS closed_at
FROM gaps LEFT JOIN ids ON record_id BETWEEN first_missing AND last_missing
GROUP BY load_date, first_missing, last_missing
