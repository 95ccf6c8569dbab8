-- uses: counted
SELECT day, ci_system, count(*) AS requests, count(DISTINCT client) AS unique_clients,
    count(*) / max(day_total) AS share
FROM (
    SELECT day, client, day_total, unnest(list_distinct(string_split(ci, ','))) AS ci_system
    FROM (SELECT *, count(*) OVER (PARTITION BY day) AS day_total FROM counted)
)
WHERE ci_system != '' GROUP BY ALL
