-- uses: counted, platforms
SELECT *, requests / sum(requests) OVER (PARTITION BY week) AS share
FROM (
    SELECT week, family, coalesce(cpu, '') AS cpu, count(*) AS requests,
        count(DISTINCT client) AS unique_clients
    FROM counted JOIN platforms p ON p.platform = agent_platform GROUP BY ALL
)
