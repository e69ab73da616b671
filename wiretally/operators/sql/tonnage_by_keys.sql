SELECT hour, minute, sum(total)::BIGINT AS tonnage FROM records GROUP BY ALL
