-- Every user agent in the log table or the raw lines, parsed by the current rules.
-- uses: json_lines
WITH texts AS (
    SELECT user_agent FROM access_logs UNION SELECT doc ->> 'user_agent' FROM json_lines
), matches AS (
    SELECT user_agent,
        regexp_extract(user_agent, replace(
            '^bundler/(V) rubygems/(V) ruby/(V) \(([^)]*)\) command/(.*?)(?: jruby/(V))?'
            || '(?: truffleruby/(V))?( options/(.*?))?( ci/(.*?))? ([a-f0-9]{16})(?: Gemstash/(V))?$',
            'V', '[0-9a-zA-Z.-]+'),
            ['bundler', 'rubygems', 'ruby', 'platform', 'command', 'jruby', 'truffleruby',
             'has_options', 'options', 'has_ci', 'ci', 'id', 'gemstash']) AS b,
        regexp_extract(user_agent, replace(
            '^(?:Ruby, )?RubyGems/(W) (.*) Ruby/(W) \(.*?\)(?: jruby| truffleruby| rbx)?'
            || '(?: Gemstash/(W))?$', 'W', '[0-9a-z.-]+'),
            ['rubygems', 'platform', 'ruby', 'gemstash']) AS r,
        regexp_extract(user_agent, '^Ruby, Gems ([0-9a-z.-]+)$', 1) AS gems,
        regexp_extract(user_agent, '^(?:Ruby, )?([^ /]+)(?:/([^ /]+))?', ['name', 'version']) AS g
    FROM texts WHERE user_agent IS NOT NULL
)
SELECT user_agent,
    CASE WHEN b.bundler != '' THEN 'bundler' WHEN r.rubygems != '' THEN 'rubygems'
        WHEN gems != '' THEN 'gems' ELSE nullif(g.name, '') END AS agent_name,
    coalesce(nullif(b.bundler || r.rubygems || gems, ''), nullif(g.version, '')) AS agent_version,
    nullif(b.bundler, '') AS bundler,
    nullif(b.rubygems || r.rubygems, '') AS rubygems,
    nullif(b.ruby || r.ruby, '') AS ruby,
    CASE WHEN b.bundler != '' THEN b.platform WHEN r.rubygems != '' THEN r.platform END AS platform,
    CASE WHEN b.bundler != '' THEN b.command END AS command,
    CASE WHEN b.has_options != '' THEN b.options END AS options,
    nullif(b.jruby, '') AS jruby,
    nullif(b.truffleruby, '') AS truffleruby,
    CASE WHEN b.has_ci != '' THEN b.ci END AS ci,
    nullif(r.gemstash, '') AS gemstash,
    nullif(b.id, '') AS command_id,
    nullif(b.gemstash || r.gemstash, '') AS any_gemstash
FROM matches
