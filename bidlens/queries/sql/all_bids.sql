-- uses: flat_responses
SELECT DISTINCT * EXCLUDE (day, sessionId, eventDay, isWinner) FROM flat_responses
