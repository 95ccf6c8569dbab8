-- uses: counted
SELECT day, field, value, count(*) AS total, count(DISTINCT client) AS unique_clients
FROM (SELECT * REPLACE (any_gemstash AS gemstash) FROM counted)
UNPIVOT (value FOR field IN (server_region, agent_name, command, jruby, truffleruby, gemstash))
GROUP BY ALL
