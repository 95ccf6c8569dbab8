-- For every listed or read object, its statistics key and its export key without the folder.
WITH keys AS (
    SELECT object_key,
        regexp_replace(regexp_replace(object_key, '^(fastly_json/)+', ''), '(\.log\.gz)+$', '') AS r
    FROM (SELECT object_key FROM log_objects UNION SELECT object_key FROM log_lines)
)
SELECT object_key, replace(object_key || '.json', 'fastly_json', 'fastly_stats') AS stats_key,
    CASE WHEN contains(r, '/') THEN r
        WHEN len(r) >= 10 THEN concat_ws('/', r[1:4], r[6:7], r[9:10], r) END || '.json.gz'
        AS export_path
FROM keys
