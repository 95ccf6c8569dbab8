-- uses: key_layout
SELECT l.object_key, stats_key, if(d.object_key IS NULL, 'missing', 'stale') AS reason, l.size_bytes,
    l.storage_class = 'GLACIER' AS needs_restore
FROM log_objects l JOIN key_layout USING (object_key)
LEFT JOIN log_objects d ON d.object_key = stats_key
WHERE regexp_full_match(l.object_key, '(?s)fastly_json/.*\.log(\.gz)?')
    AND (d.object_key IS NULL OR d.last_modified < l.last_modified)
