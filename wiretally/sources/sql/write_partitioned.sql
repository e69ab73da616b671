SELECT hour, minute, ggsn_ip, sum(total)::BIGINT AS tonnage FROM records GROUP BY ALL
