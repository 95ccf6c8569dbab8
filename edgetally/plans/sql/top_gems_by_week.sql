-- uses: resolved
WITH ranked AS (
    SELECT week, (row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, gem))::INT AS position,
        gem, count(*) AS downloads
    FROM resolved WHERE week IS NOT NULL GROUP BY week, gem
)
SELECT r.*, p.position AS previous_position
FROM ranked r LEFT JOIN ranked p ON p.gem = r.gem AND p.week = r.week - 7
WHERE r.position <= 20
