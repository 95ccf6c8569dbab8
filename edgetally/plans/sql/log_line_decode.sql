-- uses: checked_lines
SELECT object_key, line_no,
    doc ->> 'timestamp' AS "timestamp",
    (doc ->> 'time_elapsed')::BIGINT AS time_elapsed,
    if(list_contains(strings, 'client_ip'), doc ->> 'client_ip', NULL) AS client_ip,
    doc ->> 'client_continent' AS client_continent,
    doc ->> 'client_country' AS client_country,
    doc ->> 'client_region' AS client_region,
    doc ->> 'client_city' AS client_city,
    doc ->> 'client_latitude' AS client_latitude,
    doc ->> 'client_longitude' AS client_longitude,
    doc ->> 'client_timezone' AS client_timezone,
    doc ->> 'client_connection' AS client_connection,
    doc ->> 'request' AS request,
    doc ->> 'request_host' AS request_host,
    doc ->> 'request_path' AS request_path,
    doc ->> 'request_query' AS request_query,
    (doc ->> 'request_bytes')::BIGINT AS request_bytes,
    doc ->> 'user_agent' AS user_agent,
    (doc ->> 'http2')::BOOLEAN AS http2,
    (doc ->> 'tls')::BOOLEAN AS tls,
    doc ->> 'tls_version' AS tls_version,
    doc ->> 'tls_cipher' AS tls_cipher,
    status AS response_status,
    doc ->> 'response_text' AS response_text,
    (doc ->> 'response_bytes')::BIGINT AS response_bytes,
    doc ->> 'response_cache' AS response_cache,
    doc ->> 'cache_state' AS cache_state,
    (doc ->> 'cache_lastuse')::DOUBLE AS cache_lastuse,
    (doc ->> 'cache_hits')::BIGINT AS cache_hits,
    doc ->> 'server_region' AS server_region,
    doc ->> 'server_datacenter' AS server_datacenter,
    nullif(doc ->> 'gem', '') AS gem,
    nullif(doc ->> 'version', '') AS version,
    nullif(doc ->> 'platform', '') AS platform
FROM checked_lines WHERE export_fault IS NULL
