-- uses: resolved
SELECT level, if(depth >= 1, coalesce(client_continent, ''), '') AS continent,
    if(depth >= 2, coalesce(client_country, ''), '') AS country,
    if(depth >= 3, coalesce(client_city, ''), '') AS city,
    count(*) AS downloads, count(DISTINCT gem) AS gems,
    sum(if(response_bytes BETWEEN 0 AND 4294967295, response_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT *, unnest(['world', 'continent', 'country', 'city']) AS level, unnest(range(4)) AS depth
    FROM resolved)
GROUP BY ALL
