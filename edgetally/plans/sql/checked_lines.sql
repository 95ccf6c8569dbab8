-- Raw lines with their client and their faults.
-- uses: line_members, addresses
SELECT object_key, line_no, doc, strings, client,
    ['timestamp', 'request_path', 'request_query', 'user_agent', 'tls_cipher'] AS shared,
    shared || ['client_continent', 'client_country', 'client_region', 'client_city',
        'client_timezone', 'client_connection', 'request', 'request_host', 'tls_version',
        'response_text', 'response_cache', 'cache_state', 'server_region', 'server_datacenter']
        AS texts,
    ['time_elapsed', 'request_bytes', 'response_bytes', 'cache_hits'] AS numbers,
    (doc ->> 'request_path') IN ('/versions', '/specs.4.8.gz', '/latest_specs.4.8.gz',
            '/prerelease_specs.4.8.gz')
        OR ((doc ->> 'request_path') = '/api/v1/dependencies' AND (doc ->> 'request_query') = '')
        AS is_index,
    CASE WHEN list_contains(strings || counters, 'response_status')
        AND regexp_full_match(doc ->> 'response_status', '\+?[0-9]+')
        THEN try_cast(doc ->> 'response_status' AS USMALLINT)::INT END AS status,
    CASE WHEN doc IS NULL THEN 'not_json'
        WHEN NOT list_has_all(given, shared) THEN 'missing_field'
        WHEN NOT list_has_all(strings, shared || list_intersect(json_keys(doc), ['client_ip']))
            THEN 'bad_type'
        WHEN is_index AND len(doc ->> 'timestamp') < 10 THEN 'short_timestamp'
        WHEN is_index AND client IS NULL THEN 'bad_address'
    END AS stats_fault,
    CASE WHEN doc IS NULL THEN 'not_json'
        WHEN NOT list_has_all(given, texts || numbers || ['http2', 'response_status', 'cache_lastuse'])
            THEN 'missing_field'
        WHEN NOT list_has_all(strings, texts || list_intersect(given,
                ['client_latitude', 'client_longitude', 'gem', 'version', 'platform']))
            OR NOT list_has_all(booleans, list_intersect(given, ['http2', 'tls']))
            OR NOT list_has_all(counters, numbers)
            OR json_type(doc, 'cache_lastuse') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            OR status IS NULL THEN 'bad_type'
    END AS export_fault
FROM line_members JOIN addresses ON client_ip = coalesce(doc ->> 'client_ip', '0.0.0.0')
