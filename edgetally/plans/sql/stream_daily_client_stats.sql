-- uses: daily_client_stats
SELECT * FROM daily_client_stats
