-- Every address in the log table or the raw lines, with its canonical spelling.
-- uses: json_lines
WITH spellings AS (
    SELECT client_ip FROM access_logs
    UNION SELECT doc ->> 'client_ip' FROM json_lines
    UNION SELECT '0.0.0.0'
), tails AS (
    SELECT client_ip, string_split(client_ip, ':')[-1] AS tail,
        regexp_full_match(tail || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
            AS dotted,
        [printf('%02x', try_cast(n AS INT)) FOR n IN string_split(tail, '.')] AS bytes,
        if(dotted, client_ip[:-len(tail) - 1] || bytes[1] || bytes[2] || ':' || bytes[3] || bytes[4],
            client_ip) AS plain,
        [if(h = '', [], string_split(h, ':')) FOR h IN string_split(plain, '::')] AS halves
    FROM spellings WHERE client_ip IS NOT NULL
), expanded AS (
    SELECT *, CASE
        WHEN len(halves) = 1 THEN halves[1]
        WHEN len(halves) = 2 AND len(flatten(halves)) < 8
            THEN halves[1] || ['0' FOR i IN range(8 - len(flatten(halves)))] || halves[2]
    END AS words
    FROM tails
)
SELECT client_ip, CASE
    WHEN dotted AND tail = client_ip THEN client_ip
    WHEN regexp_full_match(array_to_string(words, ':') || ':', '([0-9a-fA-F]{1,4}:){8}')
        THEN array_to_string([lpad(lower(w), 4, '0') FOR w IN words], ':')
END AS client
FROM expanded
