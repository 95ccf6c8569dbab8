-- uses: enriched_requests
SELECT r.* EXCLUDE (user_agent), bundler, command, options, ci
FROM (
    SELECT command_id, min(request_time) AS started, max(request_time) AS ended, count(*) AS requests,
        count(*) FILTER (is_index) AS index_requests, count(*) FILTER (is_download) AS downloads,
        count(DISTINCT client) FILTER (client != '0.0.0.0') AS addresses,
        min(user_agent) AS user_agent
    FROM enriched_requests WHERE command_id IS NOT NULL AND request_time IS NOT NULL
    GROUP BY command_id
) r JOIN agents USING (user_agent)
