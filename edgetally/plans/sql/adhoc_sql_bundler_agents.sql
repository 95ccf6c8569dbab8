SELECT user_agent FROM access_logs
WHERE user_agent LIKE 'bundler%' AND request_path IN ('/api/v1/dependencies', '/versions')
