-- One row per event inside the notifications.
WITH messages AS (
    SELECT delivery_id, received_at, unnest(records) AS envelope,
        generate_subscripts(records, 1)::INT AS outer_pos
    FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS records
        FROM notifications)
), records AS (
    SELECT delivery_id, received_at, outer_pos, unnest(records) AS event,
        generate_subscripts(records, 1)::INT AS inner_pos
    FROM (SELECT *,
            json_extract(try_cast(envelope ->> '$.Sns.Message' AS JSON), '$.Records[*]') AS records
        FROM messages WHERE json_type(envelope, '$.Sns.Message') = 'VARCHAR')
), texts AS (
    SELECT *, [if(json_type(event, p) = 'VARCHAR', json_extract_string(event, p), NULL) FOR p IN [
        '$.eventName', '$.s3.bucket.name', '$.s3.object.key', '$.s3.object.eTag',
        '$.s3.object.sequencer']] AS text
    FROM records
)
SELECT delivery_id, outer_pos, inner_pos, text[1] AS event_name, text[2] AS bucket,
    try(url_decode(text[3])) AS object_key,
    CASE WHEN event_name IS NULL THEN 'skipped'
        WHEN NOT regexp_full_match(event_name,
            'ObjectRestore:Completed|ObjectCreated:(Put|Post|Copy|CompleteMultipartUpload)')
            THEN 'unexpected'
        WHEN bucket IS NULL OR text[3] IS NULL THEN 'skipped'
        WHEN object_key IS NULL THEN 'bad_key'
        WHEN event_name LIKE 'ObjectRestore%' THEN 'backfill' ELSE 'incremental' END AS action,
    received_at, text[4] AS etag, text[5] AS sequencer
FROM texts
