-- The rows of the request table.
-- uses: user_agent_fields_legacy
SELECT l.* EXCLUDE (gem, version, platform), a.* EXCLUDE (user_agent, requests),
    l.timestamp[1:4] AS year, l.timestamp[6:7] AS month, l.timestamp[9:10] AS day
FROM access_logs l JOIN user_agent_fields_legacy a USING (user_agent)
WHERE l.timestamp IS NOT NULL
