SELECT hour, minute, transaction_downlink_bytes, transaction_uplink_bytes, http_url, http_reply_code
FROM edr
