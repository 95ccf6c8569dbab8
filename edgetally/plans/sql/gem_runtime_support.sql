-- uses: resolved
SELECT *, downloads / sum(downloads) OVER (PARTITION BY gem) AS share,
    sum(downloads) OVER (PARTITION BY gem ORDER BY ruby_major DESC, ruby_minor DESC)
        / sum(downloads) OVER (PARTITION BY gem) AS share_at_least
FROM (
    SELECT gem, split_part(series, '.', 1)::INT AS ruby_major,
        split_part(series, '.', 2)::INT AS ruby_minor, count(*) AS downloads
    FROM resolved WHERE regexp_full_match(series, '[0-9]{1,9}\.[0-9]{1,9}') GROUP BY ALL
)
