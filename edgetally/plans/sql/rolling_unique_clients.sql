-- uses: counted_values
WITH visits AS (SELECT DISTINCT day, field, value, client FROM counted_values WHERE is_version)
SELECT d.day, field, value,
    count(DISTINCT client) FILTER (d.day - v.day < 1) AS clients_1d,
    count(DISTINCT client) FILTER (d.day - v.day < 7) AS clients_7d,
    count(DISTINCT client) AS clients_28d
FROM (SELECT DISTINCT day, field, value FROM visits) d JOIN visits v USING (field, value)
WHERE d.day - v.day BETWEEN 0 AND 27
GROUP BY d.day, field, value
