-- uses: flat_requests, first_load
SELECT year, month, day, count(*) AS requests,
    count(*) FILTER (object_key NOT IN (FROM first_load)) AS added,
    count(DISTINCT object_key) AS objects, count(bundler) AS bundler_requests
FROM flat_requests GROUP BY year, month, day
