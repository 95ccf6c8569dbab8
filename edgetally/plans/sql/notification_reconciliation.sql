-- uses: storage_events
SELECT object_key, count(*) FILTER (action = 'incremental') AS created_events,
    count(*) FILTER (action = 'backfill') AS restore_events, size_bytes,
    CASE WHEN size_bytes IS NULL THEN 'not_listed' WHEN count(action) = 0 THEN 'not_announced'
        ELSE 'matched' END AS status
FROM (SELECT object_key, action FROM storage_events WHERE action IN ('incremental', 'backfill'))
FULL JOIN log_objects USING (object_key)
WHERE starts_with(object_key, 'fastly_json/')
GROUP BY object_key, size_bytes
