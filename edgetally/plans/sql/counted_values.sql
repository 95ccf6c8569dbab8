-- One row per counted request and field that has a value.
-- uses: counted_requests
SELECT object_key, request_time, request_time::DATE AS day, client, field, value,
    field IN ('bundler', 'rubygems', 'ruby') AS is_version
FROM counted_requests
UNPIVOT (value FOR field IN (tls_cipher, rubygems, bundler, ruby, platform, ci, gemstash))
