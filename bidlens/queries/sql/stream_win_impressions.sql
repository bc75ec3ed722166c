-- uses: auction_outcomes
SELECT sessionId, eventTimestamp, adNetworkId, winBid, shownAt - eventTimestamp AS delayMs
FROM auction_outcomes
JOIN (
    SELECT DISTINCT sessionId, eventTimestamp AS shownAt
    FROM auction_events
    WHERE eventType = 'IMPRESSION'
) USING (sessionId)
WHERE won AND shownAt::HUGEINT - eventTimestamp BETWEEN 0 AND 3600000
