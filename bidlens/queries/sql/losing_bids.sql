-- uses: flat_responses
SELECT * EXCLUDE (day, sessionId, eventDay, isWinner) FROM flat_responses WHERE NOT isWinner
