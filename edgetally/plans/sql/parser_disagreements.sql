-- uses: agents, user_agent_fields_legacy
SELECT field, CASE WHEN new IS NULL AND old IS NULL THEN 'both_null'
        WHEN old IS NULL THEN 'only_current' WHEN new IS NULL THEN 'only_legacy'
        WHEN new = old THEN 'same' ELSE 'different' END AS verdict,
    sum(requests)::BIGINT AS requests, count(*) AS agents
FROM (
    SELECT requests,
        unnest(['bundler', 'rubygems', 'ruby', 'platform', 'jruby', 'ci', 'gemstash', 'command',
            'options']) AS field,
        unnest([a.bundler, a.rubygems, a.ruby, a.platform, a.jruby, a.ci, a.gemstash, a.command,
            a.options]) AS new,
        unnest([l.bundler, l.rubygems, l.ruby, l.platform, l.jruby, l.ci, l.gemstash,
            l.bundler_command, l.bundler_options]) AS old
    FROM agents a JOIN user_agent_fields_legacy l USING (user_agent)
)
GROUP BY ALL
