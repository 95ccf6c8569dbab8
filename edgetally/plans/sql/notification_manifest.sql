-- uses: storage_events
SELECT * EXCLUDE (received_at, etag, sequencer) FROM storage_events
