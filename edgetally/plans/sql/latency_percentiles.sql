SELECT server_datacenter, cache_hit, len(times) AS requests,
    times[(50 * len(times) + 99) // 100] AS p50, times[(90 * len(times) + 99) // 100] AS p90,
    times[(99 * len(times) + 99) // 100] AS p99, times[-1] AS slowest
FROM (
    SELECT coalesce(server_datacenter, '') AS server_datacenter,
        coalesce(cache_state LIKE 'HIT%', false) AS cache_hit,
        list(time_elapsed ORDER BY time_elapsed) AS times
    FROM access_logs WHERE time_elapsed BETWEEN 0 AND 4294967295 GROUP BY 1, 2
)
