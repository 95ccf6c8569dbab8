"""Explicit input schemas. The library never infers a schema from JSON or CSV."""

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The fields that the CDN writes for every request, in log format order.
REQUEST_COLUMNS = {
    "timestamp": "string",
    "time_elapsed": "bigint",
    "client_ip": "string",
    "client_continent": "string",
    "client_country": "string",
    "client_region": "string",
    "client_city": "string",
    "client_latitude": "string",
    "client_longitude": "string",
    "client_timezone": "string",
    "client_connection": "string",
    "request": "string",
    "request_host": "string",
    "request_path": "string",
    "request_query": "string",
    "request_bytes": "bigint",
    "user_agent": "string",
    "http2": "boolean",
    "tls": "boolean",
    "tls_version": "string",
    "tls_cipher": "string",
    "response_status": "string",
    "response_text": "string",
    "response_bytes": "bigint",
    "response_cache": "string",
    "cache_state": "string",
    "cache_lastuse": "double",
    "cache_hits": "bigint",
    "server_region": "string",
    "server_datacenter": "string",
}

# Newer logs also identify the downloaded release.
RELEASE_COLUMNS = {"gem": "string", "version": "string", "platform": "string"}

LOG_COLUMNS = REQUEST_COLUMNS | RELEASE_COLUMNS

# Field types in a raw log line. A status may be a JSON number or a string of digits.
JSON_FIELD_TYPES = LOG_COLUMNS | {"response_status": "status"}

# Fields that may be missing or null in a raw line. ``client_ip`` may be missing but not null.
OPTIONAL_FIELDS = ("client_latitude", "client_longitude", "tls", *RELEASE_COLUMNS)

# The name lookup table stores each length as a single byte.
MAX_NAME_LENGTH = 255

TABLES = {
    "access_logs": to_ddl({"object_key": "string"} | LOG_COLUMNS),
    "log_lines": "object_key string, line_no bigint, line string",
    "log_files": "object_key string, content binary",
    "name_lengths": "line_no bigint, full_name string, name_length int, version_length int",
    "log_objects": (
        "object_key string, size_bytes bigint, last_modified timestamp, etag string, "
        "storage_class string"
    ),
    "notifications": "delivery_id bigint, received_at timestamp, payload string",
}
