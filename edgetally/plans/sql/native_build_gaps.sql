-- uses: resolved, platforms
SELECT gem, family, coalesce(cpu, '') AS cpu, count(*) AS downloads,
    count(*) FILTER (d.platform = 'ruby') AS source_downloads,
    avg((d.platform = 'ruby')::INT) AS source_share
FROM resolved d JOIN platforms p ON p.platform = agent_platform
WHERE gem IN (SELECT gem FROM resolved WHERE platform != 'ruby')
GROUP BY 1, 2, 3
