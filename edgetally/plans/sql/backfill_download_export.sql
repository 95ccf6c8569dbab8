-- uses: due_exports
SELECT object_key, export_key, release[1] AS gem, release[2] AS version, release[3] AS platform,
    count(*) AS downloads
FROM due_exports JOIN line_downloads USING (object_key)
WHERE action = 'backfill' AND written AND release IS NOT NULL
GROUP BY ALL
