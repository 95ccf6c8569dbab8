-- uses: resolved
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY gem) AS baskets
    FROM (SELECT DISTINCT command_id, gem FROM resolved WHERE command_id IS NOT NULL)
)
SELECT a.gem AS gem_a, b.gem AS gem_b, count(*) AS together, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT command_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.command_id = b.command_id AND a.gem < b.gem
GROUP BY a.gem, b.gem, a.baskets, b.baskets HAVING count(*) >= 2
