-- uses: addresses
SELECT c.client_ip,
    CASE WHEN client IS NULL THEN 'invalid' WHEN client LIKE '%:%' THEN 'v6' ELSE 'v4' END AS family,
    client, count(*) AS requests
FROM access_logs l JOIN addresses c ON c.client_ip = coalesce(l.client_ip, '0.0.0.0')
GROUP BY ALL
