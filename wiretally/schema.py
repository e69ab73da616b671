"""Column names and schemas of the usage table and its two lookups.

An *EDR* is one usage record, *tonnage* is downlink plus uplink bytes, and a *GGSN* is a packet
gateway.
"""

SUBSCRIBER = "radius_user_name"
DOWNLINK = "transaction_downlink_bytes"
UPLINK = "transaction_uplink_bytes"
URL = "http_url"
CONTENT_TYPE_HEADER = "http_content_type"
REPLY_CODE = "http_reply_code"
GATEWAY_IP = "ggsn_ip"

# Derived columns.
TOTAL_BYTES = "transaction_total_bytes"
DOMAIN = "domain_name"
GATEWAY = "ggsn_name"

# Time of day set by the collector. It has no date, so grouping by it aggregates across days.
TIME_KEYS = ("hour", "minute")

EDR_TYPES = {
    "record_id": "bigint",
    "hour": "int",
    "minute": "int",
    SUBSCRIBER: "string",
    DOWNLINK: "int",
    UPLINK: "int",
    URL: "string",
    CONTENT_TYPE_HEADER: "string",
    REPLY_CODE: "string",
    GATEWAY_IP: "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
EDR_COLUMNS = tuple(EDR_TYPES)
EDR_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in EDR_TYPES.items())

LOOKUP_SCHEMA = "content_type string, category string"

RULES_TYPE = "array<struct<conditions: array<struct<value: string>>>>"
