-- uses: message_events as source_events, daily_revenue
SELECT * FROM daily_revenue
