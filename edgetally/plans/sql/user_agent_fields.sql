-- uses: agents
SELECT * EXCLUDE (any_gemstash)
FROM (SELECT user_agent, count(*) AS requests FROM access_logs GROUP BY ALL)
JOIN agents USING (user_agent)
