-- The log table with each row's time, client, agent and purpose.
-- uses: addresses, agents
SELECT l.*, c.client, a.* EXCLUDE (user_agent, platform), a.platform AS agent_platform,
    CASE WHEN regexp_full_match(l.timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND l.timestamp >= '0001' THEN try_cast(l.timestamp AS TIMESTAMP) END AS request_time,
    request_time::DATE AS day,
    date_trunc('week', request_time)::DATE AS week,
    CASE WHEN regexp_full_match(response_status, '\+?[0-9]+')
        THEN try_cast(response_status AS INT) END AS status,
    coalesce(request_path IN ('/versions', '/specs.4.8.gz', '/latest_specs.4.8.gz',
            '/prerelease_specs.4.8.gz')
        OR (request_path = '/api/v1/dependencies' AND request_query = ''), false) AS is_index,
    coalesce(status IN (200, 304) AND regexp_full_match(request_path, '/gems/.+\.gem'), false)
        AS is_download,
    nullif(regexp_extract(a.ruby, '^[0-9]+\.[0-9]+'), '') AS series
FROM access_logs l
JOIN addresses c ON c.client_ip = coalesce(l.client_ip, '0.0.0.0')
LEFT JOIN agents a USING (user_agent)
