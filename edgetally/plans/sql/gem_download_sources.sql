-- uses: resolved
SELECT gem, count(*) AS downloads, count(*) FILTER (kind = 'ci') AS ci_downloads,
    count(*) FILTER (kind = 'tool') AS tool_downloads,
    count(*) FILTER (kind = 'other') AS other_downloads,
    max(if(client != '0.0.0.0', by_client, 0)) AS top_client_downloads
FROM (
    SELECT gem, client, count(*) OVER (PARTITION BY gem, client) AS by_client,
        CASE WHEN ci != '' THEN 'ci' WHEN rubygems IS NOT NULL THEN 'tool' ELSE 'other' END AS kind
    FROM resolved
)
GROUP BY gem
