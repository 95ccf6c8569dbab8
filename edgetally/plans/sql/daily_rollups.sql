-- uses: flat_requests
SELECT year, month, day, value, count(*) AS count, key
FROM (SELECT *, if(request_host = 'origin.store.example' AND starts_with(request_path, '/gems/'),
    'all_gems', NULL) AS downloads FROM flat_requests)
UNPIVOT (value FOR key IN (bundler, ci, platform, ruby, rubygems, request_host, tls_version, downloads))
GROUP BY ALL
