-- The downloads among the decodable raw lines, with outcome and release.
-- uses: log_line_decode, name_cuts
WITH named AS (
    SELECT *, request_path[7:-5] AS full_name, [gem, version, platform] AS own
    FROM log_line_decode
    WHERE response_status IN (200, 304) AND regexp_full_match(request_path, '/gems/.+\.gem')
)
SELECT named.* EXCLUDE (gem, version, platform),
    CASE WHEN list_count(own) = 3 THEN 'explicit' WHEN list_count(own) > 0 THEN 'partial'
        WHEN len(string_split(full_name, '-')) = 2 THEN 'hyphen'
        ELSE coalesce(verdict, if(response_status = 304, 'dropped', 'unknown')) END AS outcome,
    CASE outcome WHEN 'explicit' THEN own WHEN 'lookup' THEN cut
        WHEN 'hyphen' THEN string_split(full_name, '-') || ['ruby'] END AS release
FROM named LEFT JOIN name_cuts USING (full_name)
