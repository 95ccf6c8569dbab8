-- uses: enriched_requests
WITH asked AS (
    SELECT client, [p FOR p IN string_split(request_query, '&') IF starts_with(p, 'gems=')][1] AS piece
    FROM enriched_requests WHERE request_path = '/api/v1/dependencies'
)
SELECT gem, count(*) AS requests, count(DISTINCT client) AS unique_clients
FROM (SELECT client, unnest(list_distinct(string_split_regex(piece[6:], ',|%2C|%2c'))) AS gem
    FROM asked)
WHERE gem != '' GROUP BY gem
