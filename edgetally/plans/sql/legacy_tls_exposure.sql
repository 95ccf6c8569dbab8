-- uses: enriched_requests
SELECT coalesce(agent_name, '') AS agent_name, count(*) AS requests,
    count(*) FILTER (legacy) AS legacy_requests, count(DISTINCT client) AS unique_clients,
    count(DISTINCT client) - count(DISTINCT client) FILTER (NOT legacy) AS stranded_clients
FROM (SELECT *, tls_version IN ('TLSv1', 'TLSv1.1', '') AS legacy FROM enriched_requests)
WHERE tls_version IS NOT NULL AND client != '0.0.0.0' GROUP BY 1
