-- uses: enriched_requests
SELECT day, coalesce(server_datacenter, '') AS server_datacenter, count(*) AS requests,
    sum(hit)::BIGINT AS hits, avg(hit) AS hit_ratio, sum(bytes)::BIGINT AS total_bytes,
    sum(bytes * hit) / nullif(sum(bytes), 0) AS byte_hit_ratio
FROM (
    SELECT *, if(cache_state LIKE 'HIT%', 1, 0) AS hit,
        if(response_bytes BETWEEN 0 AND 4294967295, response_bytes, 0) AS bytes
    FROM enriched_requests WHERE day IS NOT NULL
)
GROUP BY 1, 2
