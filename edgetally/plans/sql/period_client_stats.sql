-- uses: counted_values
SELECT grain, date_trunc(grain, request_time)::DATE AS period_start, field, value, count(*) AS total,
    count(DISTINCT client) AS unique_clients
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM counted_values) GROUP BY ALL
