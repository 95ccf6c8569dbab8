SELECT coalesce(server_datacenter, '') AS server_datacenter, column_name, count(*) AS total,
    count(*) - count(value) AS null_rows, count(*) FILTER (value = '') AS empty_rows,
    count(value) = 0 AS all_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM access_logs)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (server_datacenter))))
GROUP BY 1, 2
