-- uses: storage_events, object_exports, agents, platforms
SELECT left(d.timestamp, 10) AS day, release[1] AS gem, release[2] AS version,
    release[3] AS platform, count(*) AS downloads, count(*) FILTER (NOT announced) AS backfilled,
    count(*) FILTER (os = 'linux') AS linux_downloads, sum(response_bytes)::BIGINT AS response_bytes,
    count(DISTINCT export_path) AS logs
FROM (
    SELECT object_key, export_path,
        object_key IN (SELECT object_key FROM storage_events WHERE action = 'incremental')
            AS announced
    FROM object_exports
    WHERE sound AND (announced OR object_key IN
        (SELECT object_key FROM log_objects WHERE starts_with(object_key, 'fastly_json/')))
    QUALIFY row_number() OVER (PARTITION BY export_path ORDER BY announced DESC, object_key) = 1
)
JOIN line_downloads d USING (object_key)
JOIN agents USING (user_agent) LEFT JOIN platforms USING (platform)
WHERE release IS NOT NULL
GROUP BY ALL
