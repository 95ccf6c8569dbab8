-- uses: resolved, platforms
SELECT object_key, d.timestamp, day, gem, version, d.platform, status AS response_status, agent_name,
    ruby, os
FROM resolved d LEFT JOIN platforms p ON p.platform = agent_platform
