-- uses: storage_events
SELECT object_key, action, count(*) AS deliveries, count(DISTINCT sequencer) AS versions,
    make_timestamp(epoch_us(min(received_at))) AS first_received_at,
    first(etag ORDER BY len(sequencer) DESC NULLS LAST, sequencer DESC, delivery_id DESC,
        outer_pos DESC, inner_pos DESC) AS etag
FROM storage_events WHERE action IN ('incremental', 'backfill') GROUP BY ALL
