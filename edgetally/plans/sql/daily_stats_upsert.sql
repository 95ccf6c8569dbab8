-- uses: counted_values, first_load
SELECT day, field, value, count(*) AS total, count(DISTINCT client) AS unique_clients,
    CASE count(f.object_key) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END
        AS change
FROM counted_values c LEFT JOIN first_load f ON f.object_key = c.object_key
GROUP BY day, field, value
