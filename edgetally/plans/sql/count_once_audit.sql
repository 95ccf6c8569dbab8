-- uses: bundler_command_runs
SELECT bundler, count(*) AS runs, count(*) FILTER (index_requests = 0) AS missed,
    count(*) FILTER (index_requests = 1) AS once, count(*) FILTER (index_requests > 1) AS several,
    sum(index_requests) / count(*) AS requests_per_run
FROM bundler_command_runs GROUP BY bundler
