-- The objects that the first run of an incremental load takes.
SELECT object_key FROM log_objects WHERE last_modified < TIMESTAMPTZ '2025-01-20 00:00:00+00'
