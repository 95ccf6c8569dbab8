-- uses: key_layout
SELECT object_key, stats_key, 'incremental/' || export_path AS export_key
FROM log_objects JOIN key_layout USING (object_key) WHERE contains(object_key, 'fastly_json')
