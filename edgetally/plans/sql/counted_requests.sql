-- uses: counted
SELECT object_key, request_time, client, request_path, tls_cipher, rubygems, bundler, ruby,
    agent_platform AS platform, ci, gemstash
FROM counted
