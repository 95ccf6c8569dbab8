-- Raw lines with the names of their members, listed by JSON type.
-- uses: json_lines
SELECT *,
    [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) != 'NULL'] AS given,
    [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) = 'VARCHAR'] AS strings,
    [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) = 'BOOLEAN'] AS booleans,
    [k FOR k IN json_keys(doc) IF json_type(doc, '/' || k) = 'UBIGINT'
        AND try_cast(json_extract_string(doc, '/' || k) AS UINTEGER) IS NOT NULL] AS counters
FROM json_lines
