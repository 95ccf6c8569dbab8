-- uses: json_lines
WITH used AS (
    SELECT doc, if(json_type(doc, 'timestamp') = 'VARCHAR', (doc ->> 'timestamp')[:7], '') AS month
    FROM json_lines WHERE doc IS NOT NULL
), members AS (
    SELECT doc, month, count(*) OVER (PARTITION BY month) AS month_lines,
        unnest(json_keys(doc)) AS member
    FROM used
)
SELECT month, member,
    CASE json_type(doc, '/' || replace(replace(member, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS lines, count(*) / max(month_lines) AS share
FROM members GROUP BY ALL
