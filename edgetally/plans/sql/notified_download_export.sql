-- uses: due_exports
SELECT object_key, export_key, if(written, 'written', 'failed') AS status, first_fatal_line,
    if(written, downloads, 0) AS downloads, if(written, bytes, 0) AS response_bytes
FROM due_exports
WHERE action = 'incremental'
