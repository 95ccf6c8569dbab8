-- uses: counted
SELECT coalesce(a, 'all') AS ruby_series, coalesce(b, 'all') AS rubygems_series,
    coalesce(c, 'all') AS bundler_series, count(*) AS requests,
    count(DISTINCT client) AS unique_clients
FROM (
    SELECT client, coalesce(series, 'none') AS a,
        coalesce(nullif(regexp_extract(rubygems, '^[0-9]+\.[0-9]+'), ''), 'none') AS b,
        coalesce(nullif(regexp_extract(bundler, '^[0-9]+\.[0-9]+'), ''), 'none') AS c
    FROM counted WHERE ruby IS NOT NULL
)
GROUP BY CUBE (a, b, c) HAVING count(*) > 0
