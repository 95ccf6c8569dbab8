-- uses: all_downloads
WITH taught AS (
    SELECT full_name, strlen(gem)::INT AS n, strlen(version)::INT AS v
    FROM all_downloads
    WHERE outcome = 'explicit' AND n <= 255 AND v <= 255
        AND full_name = gem || '-' || version || if(platform = 'ruby', '', '-' || platform)
    GROUP BY full_name, n, v
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY count(*) DESC, n, v) = 1
), merged AS (
    SELECT *, CASE WHEN name_length IS NULL THEN 'inserted'
        WHEN name_length + version_length > 0 AND (n != name_length OR v != version_length)
            THEN 'updated'
        ELSE 'kept' END AS change
    FROM name_lengths_load FULL JOIN taught USING (full_name)
)
SELECT full_name, if(change = 'kept', name_length, n) AS name_length,
    if(change = 'kept', version_length, v) AS version_length, change
FROM merged
