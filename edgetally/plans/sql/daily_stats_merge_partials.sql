-- uses: line_values
SELECT day, field, value, count(*) AS total, count(DISTINCT client) AS unique_clients,
    count(DISTINCT object_key) AS objects, count(DISTINCT (object_key, client)) AS summed_uniques
FROM line_values GROUP BY ALL
