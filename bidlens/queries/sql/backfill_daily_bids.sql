-- uses: flat_responses
SELECT
    day,
    count(genderBool) AS bidRows,
    count(*) FILTER (actualResponseStatus = 0) AS wins,
    count(*) FILTER (isfinite(actualBidPrice)) AS pricedRows,
    coalesce(sum(actualBidPrice) FILTER (isfinite(actualBidPrice)), 0) AS priceSum
FROM (SELECT DISTINCT day FROM auction_events)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (sessionId, eventDay, isWinner) FROM flat_responses)
    USING (day)
GROUP BY day
