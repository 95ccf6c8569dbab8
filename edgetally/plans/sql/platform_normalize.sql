-- uses: user_agent_fields, platforms
SELECT platform, cpu, os, os_version FROM platforms
WHERE platform IN (SELECT platform FROM user_agent_fields)
