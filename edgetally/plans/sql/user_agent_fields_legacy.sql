WITH matches AS (
    SELECT user_agent, count(*) AS requests,
        regexp_extract(user_agent, replace(
            '^bundler/(W) rubygems/(W) ruby/(W) \((.*)\) command/(.*?)(?: jruby/(W))?'
            || '(?: truffleruby/W)?(?: options/([^[:space:]].*)?)?(?: ci/([^[:space:]].*)?)? (.*)$',
            'W', '[0-9a-z.-]+'),
            ['bundler', 'rubygems', 'ruby', 'platform', 'command', 'jruby', 'options', 'ci', 'id'])
            AS b,
        regexp_extract(user_agent, replace(
            '^(?:Ruby, )?RubyGems/(W) (.*) Ruby/(W) \((.*?)\)(?: jruby|truffleruby)?'
            || '(?: Gemstash/(W))?$', 'W', '[0-9a-z.-]+'),
            ['rubygems', 'platform', 'ruby', 'build', 'gemstash']) AS r
    FROM access_logs WHERE user_agent IS NOT NULL GROUP BY user_agent
)
SELECT user_agent, requests,
    nullif(b.bundler, '') AS bundler,
    nullif(b.rubygems || r.rubygems, '') AS rubygems,
    nullif(b.ruby || r.ruby, '') AS ruby,
    nullif(b.platform || r.platform, '') AS platform,
    nullif(b.command, '') AS bundler_command,
    nullif(b.jruby, '') AS jruby,
    nullif(b.options, '') AS bundler_options,
    nullif(b.ci, '') AS ci,
    nullif(b.id, '') AS bundler_command_uid,
    nullif(r.build, '') AS ruby_build,
    nullif(r.gemstash, '') AS gemstash
FROM matches
