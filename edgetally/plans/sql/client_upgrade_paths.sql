-- uses: client_version_history
WITH moves AS (
    SELECT client, regexp_extract(ruby, '^[0-9]+\.[0-9]+') AS to_series,
        lag(to_series) OVER (PARTITION BY client ORDER BY valid_from) AS from_series
    FROM client_version_history
), numbered AS (
    SELECT *, string_split(from_series, '.')::BIGNUM[] AS old,
        string_split(to_series, '.')::BIGNUM[] AS new
    FROM moves WHERE from_series != '' AND to_series != ''
)
SELECT from_series, to_series,
    CASE WHEN new > old THEN 'up' WHEN new < old THEN 'down' ELSE 'same' END AS direction,
    count(*) AS moves, count(DISTINCT client) AS unique_clients
FROM numbered GROUP BY ALL
