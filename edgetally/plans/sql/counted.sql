-- The index requests that the statistics can count.
-- uses: enriched_requests
SELECT * FROM enriched_requests
WHERE is_index AND request_query IS NOT NULL AND user_agent IS NOT NULL AND tls_cipher IS NOT NULL
    AND client IS NOT NULL AND request_time IS NOT NULL
