-- uses: counted
WITH weekly AS (
    SELECT week, coalesce(ci, '') != '' AS in_ci, series, count(*) AS requests
    FROM counted WHERE series IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, requests / sum(requests) OVER (PARTITION BY week, in_ci) AS share FROM weekly
)
SELECT s.*, (
    SELECT max(if(p.series = s.series, p.share, 0)) FROM shares p
    WHERE p.week = s.week - 7 AND p.in_ci = s.in_ci) AS previous_share
FROM shares s
