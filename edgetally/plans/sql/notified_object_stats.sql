-- uses: storage_events, line_values, key_layout
SELECT object_key, stats_key, day, field, value, count(*) AS total,
    count(DISTINCT client) AS unique_clients
FROM line_values JOIN key_layout USING (object_key)
WHERE object_key IN (SELECT object_key FROM storage_events WHERE action = 'incremental')
GROUP BY ALL
