WITH spans AS (
    SELECT ggsn_name, hour_start, start_time, end_time
    FROM gateway_records
    WHERE start_time <= end_time
),
instants AS (
    SELECT ggsn_name, hour_start, start_time AS instant, count(*) AS starts FROM spans GROUP BY ALL
),
counted AS (
    SELECT instants.*, count(*) AS open
    FROM instants JOIN spans
        ON spans.ggsn_name = instants.ggsn_name AND instant BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT
    ggsn_name,
    hour_start,
    sum(starts)::BIGINT AS started,
    max(open) AS peak_open,
    first(instant ORDER BY open DESC, instant) AS peak_at
FROM counted
GROUP BY ALL
