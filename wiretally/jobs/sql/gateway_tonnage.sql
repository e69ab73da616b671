SELECT hour, minute, ggsn_name, sum(total)::BIGINT AS tonnage
FROM records JOIN listings USING (ggsn_ip)
GROUP BY ALL
