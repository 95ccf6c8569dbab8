-- uses: resolved, first_load
SELECT gem, version, platform, count(*) AS downloads,
    count(*) FILTER (object_key NOT IN (FROM first_load)) AS added,
    min(request_time) AS first_download, max(request_time) AS last_download
FROM resolved GROUP BY gem, version, platform
