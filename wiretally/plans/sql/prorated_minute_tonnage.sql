WITH transfers AS (
    SELECT
        ggsn_name,
        total,
        start_time,
        CASE WHEN end_time > start_time THEN end_time ELSE start_time + INTERVAL 1 MICROSECOND END
            AS finish,
        unnest(range(minute_start, finish, INTERVAL 1 MINUTE)) AS covered
    FROM gateway_records
    WHERE start_time IS NOT NULL AND total > 0
),
shares AS (
    SELECT
        *,
        epoch_us(least(finish, covered + INTERVAL 1 MINUTE))
            - epoch_us(greatest(start_time, covered)) AS overlap,
        epoch_us(finish) - epoch_us(start_time) AS duration
    FROM transfers
)
SELECT
    ggsn_name,
    covered AS minute_start,
    sum(total * (overlap / duration)) AS tonnage,
    count(*) AS transactions
FROM shares
GROUP BY ALL
