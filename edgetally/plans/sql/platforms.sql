-- The platform texts of all agents, normalised (step 1), and their rendered names (step 2).
-- uses: agents
WITH RECURSIVE steps(step, platform, cpu, os, os_version, rendered) AS (
    SELECT DISTINCT 0, '', '', '', '', platform FROM agents WHERE platform IS NOT NULL
    UNION
    SELECT step + 1, text, cpu, os, os_version,
        if(cpu IS NULL AND os_version IS NOT NULL, os || os_version,
            concat_ws('-', cpu, os, os_version))
    FROM (
        SELECT step, text,
            CASE WHEN parts[1] = '' THEN NULL WHEN len(parts) > 1 THEN first_part
                WHEN found.word LIKE 'mswin%32' THEN 'x86' END AS cpu,
            CASE WHEN parts[1] = '' THEN NULL WHEN numbered AND len(parts) = 3 THEN parts[2]
                ELSE coalesce(replace(found.word, 'jruby', 'java'), 'unknown') END AS os,
            CASE WHEN parts[1] = '' THEN NULL WHEN numbered AND len(parts) = 3 THEN parts[3]
                ELSE nullif(found.version, '') END AS os_version
        FROM (
            SELECT *, [
                {word: regexp_extract(searched, p, 1), version: regexp_extract(searched, p, 2)}
                FOR p IN patterns IF regexp_matches(searched, p)][1] AS found
            FROM (
                SELECT step, rendered AS text, string_split(rtrim(text, '-'), '-') AS pieces,
                    regexp_full_match(pieces[-1], '\p{Nd}+(\.\p{Nd}+)?') AS numbered,
                    if(len(pieces) > 2 AND NOT numbered,
                        pieces[:-3] || [pieces[-2] || '-' || pieces[-1]], pieces) AS parts,
                    if(regexp_matches(parts[1], 'i\p{Nd}86'), 'x86', parts[1]) AS first_part,
                    coalesce(parts[2], first_part) AS searched,
                    [replace(replace(p, '\d', '\p{Nd}'), '\w', '[\pL\pM\p{Nd}\p{Nl}\p{Pc}]') FOR p IN [
                        '(aix)(\d+)?', '(cygwin)()', '(darwin)(\d+)?', '^(macruby)()$',
                        '(freebsd)(\d+)?', '^(jruby)()$', '^(java)(\d+(?:\.\d+)*)?',
                        '^(dalvik)(\d+)?$', '^(dotnet)()$', '^(dotnet)(\d+(?:\.\d+)*)',
                        '(linux)-?(\w+)?', '(mingw32)()', '(mingw)-?(\w+)?',
                        '(mswin\d+)(?:_(\d+))?', '(netbsdelf)()', '(openbsd)(\d+\.\d+)?',
                        '(solaris)(\d+\.\d+)?', '(wasi)()']] AS patterns
                FROM steps WHERE step < 2
            )
        )
    )
)
SELECT DISTINCT * EXCLUDE (step),
    CASE WHEN platform LIKE '%darwin%' THEN 'darwin' WHEN platform LIKE '%linux%' THEN 'linux'
        WHEN regexp_matches(platform, 'mswin|mingw') THEN 'windows'
        WHEN platform LIKE '%bsd%' THEN 'bsd' ELSE 'other' END AS family
FROM steps WHERE step > 0
