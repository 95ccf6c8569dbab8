-- uses: all_downloads
SELECT d.timestamp, full_name, status AS response_status, outcome, gem, version, platform
FROM all_downloads d
