SELECT *, dense_rank() OVER (PARTITION BY hour ORDER BY tonnage DESC)::INTEGER AS minute_rank
FROM (SELECT hour, minute, sum(total)::BIGINT AS tonnage FROM records GROUP BY ALL)
