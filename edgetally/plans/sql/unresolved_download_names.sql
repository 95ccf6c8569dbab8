-- uses: all_downloads
SELECT full_name, outcome, outcome != 'dropped' AS fatal, count(*) AS requests,
    count(DISTINCT object_key) AS objects, min(object_key) AS first_object
FROM all_downloads WHERE release IS NULL GROUP BY ALL
