SELECT record_id, ggsn_ip, ggsn_name FROM edr JOIN listings USING (ggsn_ip)
