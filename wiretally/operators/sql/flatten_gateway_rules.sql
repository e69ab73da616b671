SELECT ggsn_name, ggsn_ip, (SELECT count(*) FROM edr WHERE edr.ggsn_ip = listings.ggsn_ip) AS hits
FROM listings
