-- uses: bundler_command_runs
WITH verbs AS (
    SELECT split_part(command, ' ', 1) AS verb, options, count(*) OVER (PARTITION BY verb) AS total
    FROM bundler_command_runs
)
SELECT verb, option_name, count(*) AS runs, count(*) / max(total) AS share
FROM (SELECT *, unnest(list_distinct(string_split(options, ','))) AS option_name FROM verbs)
WHERE option_name != '' GROUP BY ALL
