-- uses: enriched_requests
SELECT day, count(*) AS requests, count(*) - count(delivered) AS unlisted,
    count(*) FILTER (delivered > day + INTERVAL 30 HOURS) AS late, max(delivered) AS complete_at,
    floor(max(epoch_us(delivered) - epoch_us(request_time)) / 1e6)::BIGINT AS max_lag_seconds
FROM enriched_requests
LEFT JOIN (SELECT object_key, make_timestamp(epoch_us(last_modified)) AS delivered FROM log_objects)
    USING (object_key)
WHERE day IS NOT NULL GROUP BY day
