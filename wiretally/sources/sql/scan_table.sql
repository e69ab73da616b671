SELECT hour, radius_user_name, transaction_downlink_bytes, transaction_uplink_bytes FROM edr
