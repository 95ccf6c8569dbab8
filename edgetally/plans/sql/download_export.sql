-- uses: line_downloads, agents, platforms
SELECT d.timestamp, request_path, request_query, agent_name AS ua_agent_name,
    agent_version AS ua_agent_version, bundler AS ua_bundler, rubygems AS ua_rubygems,
    ruby AS ua_ruby, cpu AS ua_cpu, os AS ua_os, os_version AS ua_os_version, command AS ua_command,
    options AS ua_options, jruby AS ua_jruby, truffleruby AS ua_truffleruby, ci AS ua_ci,
    gemstash AS ua_gemstash, tls_cipher, time_elapsed, client_continent, client_country,
    client_region, client_city, client_latitude, client_longitude, client_timezone,
    client_connection, request, request_host, request_bytes, http2, tls, tls_version,
    response_status, response_text, response_bytes, response_cache, cache_state,
    cache_lastuse::FLOAT AS cache_lastuse, cache_hits, server_region, server_datacenter,
    release[1] AS gem, release[2] AS version, release[3] AS platform
FROM line_downloads d JOIN agents USING (user_agent) LEFT JOIN platforms USING (platform)
WHERE release IS NOT NULL
