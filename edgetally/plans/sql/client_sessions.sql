-- uses: enriched_requests
WITH used AS (
    SELECT client, request_time, user_agent,
        epoch(request_time - lag(request_time) OVER (PARTITION BY client ORDER BY request_time))
            AS pause
    FROM enriched_requests WHERE client != '0.0.0.0' AND request_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY client ORDER BY request_time) AS n
    FROM used
)
SELECT client, min(request_time) AS started, max(request_time) AS ended, count(*) AS requests,
    count(DISTINCT user_agent) AS agents
FROM numbered GROUP BY client, n
