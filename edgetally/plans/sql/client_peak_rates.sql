-- uses: enriched_requests
SELECT client, count(*) AS requests, max(recent) AS peak_requests,
    first(request_time ORDER BY recent DESC, request_time) AS peak_at
FROM (
    SELECT client, request_time, count(*) OVER (PARTITION BY client ORDER BY request_time
        RANGE BETWEEN INTERVAL 59 SECONDS PRECEDING AND CURRENT ROW) AS recent
    FROM enriched_requests WHERE client != '0.0.0.0' AND request_time IS NOT NULL
)
GROUP BY client
