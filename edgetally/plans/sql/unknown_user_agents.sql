-- uses: checked_lines, agents
SELECT object_key, line_no, user_agent
FROM checked_lines JOIN agents ON user_agent = (doc ->> 'user_agent')
WHERE agent_name IS NULL AND coalesce(stats_fault, '') NOT IN ('not_json', 'missing_field', 'bad_type')
