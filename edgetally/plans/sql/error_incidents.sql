-- uses: enriched_requests
WITH bad AS (
    SELECT server_datacenter, date_trunc('hour', request_time) AS hour, count(*) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS errors
    FROM enriched_requests WHERE server_datacenter IS NOT NULL AND request_time IS NOT NULL
    GROUP BY 1, 2 HAVING errors >= 2 AND errors * 10 >= requests
)
SELECT server_datacenter, min(hour) AS started, max(hour) + INTERVAL 1 HOUR AS ended,
    sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY server_datacenter ORDER BY hour))
    AS stretch FROM bad)
GROUP BY server_datacenter, stretch
