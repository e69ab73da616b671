SELECT hour, http_reply_code, sum(total)::BIGINT AS tonnage, count(*) AS hits
FROM records
GROUP BY ALL
