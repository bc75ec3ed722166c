-- The flat bids of the 14 day folders before each of two run dates.
-- uses: flat_responses
SELECT DISTINCT * EXCLUDE (day, sessionId, eventDay, isWinner)
FROM unnest([DATE '2024-03-11', DATE '2024-03-12']) AS runs (runDate)
JOIN flat_responses ON runDate - day BETWEEN 1 AND 14
