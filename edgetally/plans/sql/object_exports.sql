-- Whether each object with lines can be exported to a local folder.
-- uses: line_downloads, key_layout
SELECT object_key, export_path,
    min(line_no) FILTER (export_fault IS NOT NULL OR outcome IN ('partial', 'unknown', 'bad_lengths'))
        AS first_fatal_line,
    first_fatal_line IS NULL AND export_path IS NOT NULL AND NOT contains(export_path, chr(0))
        AND len([n FOR n IN split(export_path, '/') IF n IN ('', '.', '..') OR strlen(n) > 255]) = 0
        AS sound,
    count(release) AS downloads,
    coalesce(sum(response_bytes) FILTER (release IS NOT NULL), 0)::BIGINT AS bytes
FROM checked_lines JOIN key_layout USING (object_key)
LEFT JOIN line_downloads USING (object_key, line_no)
GROUP BY object_key, export_path
