-- uses: gem_daily_downloads
SELECT * FROM (
    SELECT gem, day, downloads, (
        SELECT coalesce(sum(p.downloads), 0) / 7 FROM gem_daily_downloads p
        WHERE p.gem = d.gem AND d.day - p.day BETWEEN 1 AND 7) AS baseline
    FROM gem_daily_downloads d
)
WHERE downloads >= 5 AND downloads > 4 * baseline
    AND day >= (SELECT min(day) + 7 FROM gem_daily_downloads)
