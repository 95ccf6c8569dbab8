-- uses: json_lines
WITH matches AS (
    SELECT unnest(regexp_extract(doc ->> 'user_agent', replace(
        '(?m)^bundler/(V) rubygems/(V) ruby/(V) \(([^-]+)-([^-]+)-(.+)\) command/(.*?) '
        || '(?:jruby/(V) )?(?:options/(.+?) )?(?:ci/(.+) )?[a-f0-9]+(?: (.+))?$', 'V', '[a-z0-9.]+'),
        ['bundler', 'rubygems', 'ruby', 'cpu', 'vendor', 'os', 'command', 'jruby', 'options', 'ci',
         'extra']))
    FROM json_lines WHERE json_type(doc, 'user_agent') = 'VARCHAR'
), parts AS (
    SELECT field, value FROM (FROM matches WHERE bundler != '')
    UNPIVOT (value FOR field IN (bundler, rubygems, ruby, cpu, vendor, os, command, jruby, ci, extra))
    WHERE value != '' OR field = 'command'
    UNION ALL
    SELECT 'options', unnest(string_split(nullif(rtrim(options, ','), ''), ',')) FROM matches
    UNION ALL
    SELECT 'platforms', CASE WHEN os LIKE '%darwin%' THEN 'darwin' WHEN os LIKE '%linux%' THEN 'linux'
        WHEN regexp_matches(os, 'mswin|mingw') THEN 'windows' WHEN os LIKE '%bsd%' THEN 'bsd' END
    FROM matches
)
SELECT field, value, count(*) AS total FROM parts WHERE value IS NOT NULL GROUP BY ALL
