WITH contents AS (
    SELECT object_key, row(*COLUMNS(* EXCLUDE (object_key))) AS content FROM access_logs
)
SELECT object_key, count(*) AS total, count(*) FILTER (NOT at_home) AS resent,
    count(*) FILTER (at_home) AS kept, count(DISTINCT content) FILTER (at_home) AS kept_distinct
FROM (SELECT *, object_key = min(object_key) OVER (PARTITION BY content) AS at_home FROM contents)
GROUP BY object_key
