-- What the name table makes of each name. The release is null where a cut is impossible.
-- uses: name_lengths_load
WITH cuts AS (
    SELECT full_name, name_length + 1 + version_length AS stop, encode(full_name) AS bytes,
        [try(decode(bytes[:name_length])),
         try(decode(bytes[name_length + 2:stop])),
         if(stop < octet_length(bytes), try(decode(bytes[stop + 2:])), 'ruby')] AS pieces,
        try(decode(bytes[:name_length + 1]) || decode(bytes[:stop + 1])) AS heads
    FROM name_lengths_load
)
SELECT full_name,
    CASE WHEN stop = 1 THEN 'dropped'
        WHEN stop <= octet_length(bytes) AND list_count(pieces) = 3 AND heads IS NOT NULL
            THEN 'lookup'
        ELSE 'bad_lengths' END AS verdict,
    if(verdict = 'lookup', pieces, NULL) AS cut
FROM cuts
