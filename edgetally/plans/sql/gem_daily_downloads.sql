-- uses: resolved
SELECT gem, day, count(*) AS downloads, count(*) FILTER (status = 304) AS not_modified,
    count(DISTINCT version) AS versions, count(DISTINCT client) AS unique_clients,
    (sum(count(*)) OVER (PARTITION BY gem ORDER BY day))::BIGINT AS cumulative_downloads
FROM resolved WHERE day IS NOT NULL GROUP BY gem, day
