SELECT record_id, http_url, domain_name FROM records
