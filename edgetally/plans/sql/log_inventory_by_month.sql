WITH used AS (
    SELECT size_bytes,
        unnest(regexp_extract(object_key, 'fastly_json/([0-9]{4}).([0-9]{2})', ['year', 'month']))
    FROM log_objects WHERE starts_with(object_key, 'fastly_json/')
)
SELECT 'month' AS kind, year, month, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes
FROM used WHERE year != '' GROUP BY year, month
UNION ALL
SELECT 'total', '', '', count(*), coalesce(sum(size_bytes), 0)::BIGINT FROM used WHERE year != ''
UNION ALL
SELECT 'ignored', '', '', count(*), coalesce(sum(size_bytes), 0)::BIGINT FROM used WHERE year = ''
