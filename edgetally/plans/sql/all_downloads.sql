-- The downloads in the log table, with outcome and release.
-- uses: enriched_requests, name_cuts
WITH named AS (
    SELECT * EXCLUDE (gem, version, platform), request_path[7:-5] AS full_name,
        [nullif(gem, ''), nullif(version, ''), nullif(platform, '')] AS own
    FROM enriched_requests WHERE is_download
)
SELECT named.*,
    CASE WHEN list_count(own) = 3 THEN 'explicit' WHEN list_count(own) > 0 THEN 'partial'
        WHEN len(string_split(full_name, '-')) = 2 THEN 'hyphen'
        ELSE coalesce(verdict, if(status = 304, 'dropped', 'unknown')) END AS outcome,
    CASE outcome WHEN 'explicit' THEN own WHEN 'lookup' THEN cut
        WHEN 'hyphen' THEN string_split(full_name, '-') || ['ruby'] END AS release,
    release[1] AS gem, release[2] AS version, release[3] AS platform
FROM named LEFT JOIN name_cuts USING (full_name)
