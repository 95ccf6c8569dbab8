-- uses: counted_values
SELECT date_trunc('hour', request_time) AS hour, field, value, count(*) AS total,
    count(DISTINCT client) AS unique_clients
FROM counted_values WHERE is_version GROUP BY ALL
