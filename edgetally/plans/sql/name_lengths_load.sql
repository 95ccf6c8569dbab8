SELECT full_name, arg_max(name_length, line_no) AS name_length,
    arg_max(version_length, line_no) AS version_length, count(*) AS entries,
    count(DISTINCT (name_length, version_length)) > 1 AS conflicting
FROM name_lengths GROUP BY full_name
