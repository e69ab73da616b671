SELECT *, tonnage / nullif(sum(tonnage) OVER (PARTITION BY hour), 0) * 100 AS percent_tonnage
FROM (SELECT hour, minute, sum(total)::BIGINT AS tonnage FROM records GROUP BY ALL)
