-- One row per counted raw line and field that has a value.
-- uses: checked_lines, agents
SELECT * FROM (
    SELECT object_key, (doc ->> 'timestamp')[:10] AS day, client, doc ->> 'tls_cipher' AS tls_cipher,
        rubygems, bundler, ruby, platform, ci, gemstash
    FROM checked_lines JOIN agents ON user_agent = (doc ->> 'user_agent')
    WHERE stats_fault IS NULL AND is_index
) UNPIVOT (value FOR field IN (tls_cipher, rubygems, bundler, ruby, platform, ci, gemstash))
