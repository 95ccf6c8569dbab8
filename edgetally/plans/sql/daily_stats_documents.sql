-- uses: daily_client_stats
WITH slots AS (
    SELECT day, unnest(range(8)) AS slot, unnest(['tls_cipher', 'server_region', 'rubygems',
        'bundler', 'ruby', 'platform', 'ci', 'gemstash']) AS field
    FROM (SELECT DISTINCT day FROM daily_client_stats)
), quoted AS (
    -- DuckDB writes the hexadecimal digits of an escape in upper case.
    SELECT *, array_to_string([CASE WHEN starts_with(piece, '\u') THEN lower(piece) ELSE piece END
        FOR piece IN regexp_extract_all(to_json(value), '\\u....|\\.|[^\\]+')], '') AS name
    FROM daily_client_stats
), members AS (
    SELECT day, field, string_agg(
        name || ':' || json_object('total', total, 'unique', unique_clients),
        ',' ORDER BY value) AS text
    FROM quoted GROUP BY ALL
)
SELECT day,
    '{' || string_agg(concat('"', field, '":{', text, '}'), ',' ORDER BY slot) || '}' AS document
FROM slots LEFT JOIN members USING (day, field) GROUP BY day
