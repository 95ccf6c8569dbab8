-- uses: user_agent_fields, platforms
SELECT p.rendered, sum(requests)::BIGINT AS requests, count(DISTINCT p.platform) AS spellings,
    bool_and([p.cpu, p.os, p.os_version] IS NOT DISTINCT FROM [q.cpu, q.os, q.os_version])
        AS round_trips
FROM user_agent_fields a
JOIN platforms p ON p.platform = a.platform
JOIN platforms q ON q.platform = p.rendered
WHERE p.os IS NOT NULL
GROUP BY p.rendered
