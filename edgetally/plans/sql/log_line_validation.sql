-- uses: checked_lines
SELECT object_key, line_no, stats_fault, export_fault FROM checked_lines
WHERE stats_fault IS NOT NULL OR export_fault IS NOT NULL
