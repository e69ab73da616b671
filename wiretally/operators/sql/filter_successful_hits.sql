SELECT record_id, http_reply_code FROM records WHERE is_2xx
