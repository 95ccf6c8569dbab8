-- uses: enriched_requests
SELECT command_id, min(request_time) AS started, max(request_time) AS ended, count(*) AS requests,
    count(*) FILTER (is_download) AS downloads, count(DISTINCT object_key) AS objects
FROM enriched_requests WHERE command_id IS NOT NULL AND request_time IS NOT NULL
GROUP BY command_id
