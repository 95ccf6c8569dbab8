-- uses: line_values
SELECT day, field, value, count(*) AS total, count(DISTINCT client) AS unique_clients
FROM line_values GROUP BY ALL
