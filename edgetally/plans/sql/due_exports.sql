-- The announced objects by action. Of the sound ones with one export key, the lowest is written.
-- uses: storage_events, object_exports
SELECT *, action || '/' || export_path AS export_key,
    sound AND object_key = min(object_key) OVER (PARTITION BY action, export_path, sound) AS written
FROM object_exports JOIN (SELECT DISTINCT object_key, action FROM storage_events) USING (object_key)
