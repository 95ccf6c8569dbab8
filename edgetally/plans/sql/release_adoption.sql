-- uses: resolved, gem_daily_downloads
WITH daily AS (
    SELECT gem, version, day, count(*) AS own FROM resolved WHERE day IS NOT NULL GROUP BY ALL
)
SELECT gem, version, first_day,
    (sum(own) FILTER (day - first_day BETWEEN 0 AND 6))::BIGINT AS first_week_downloads,
    first_week_downloads / sum(downloads) FILTER (day - first_day BETWEEN 0 AND 6)
        AS first_week_share,
    min(day) FILTER (own > downloads / 2) AS majority_day
FROM (SELECT gem, version, min(day) AS first_day FROM daily GROUP BY ALL)
JOIN gem_daily_downloads USING (gem) LEFT JOIN daily USING (gem, version, day)
GROUP BY gem, version, first_day
