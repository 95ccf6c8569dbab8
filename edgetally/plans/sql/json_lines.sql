-- Raw lines with their JSON object as doc; null unless it is standard and repeats no name.
-- DuckDB forgives trailing commas, NaN and Infinity, so these are looked for outside of strings.
SELECT *, CASE WHEN json_valid(line) THEN
    CASE WHEN json_type(line) = 'OBJECT'
        AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
        AND NOT regexp_matches(
            regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN line END
END AS doc
FROM log_lines
