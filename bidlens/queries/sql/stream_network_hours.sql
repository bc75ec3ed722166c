-- uses: flat_responses
SELECT
    actualNetworkId,
    eventDay,
    hour,
    count(*) AS responses,
    count(*) FILTER (actualResponseStatus <= 6) AS bids,
    count(*) FILTER (actualResponseStatus = 8) AS timeouts,
    count(*) FILTER (actualResponseStatus = 9) AS noBids,
    avg(actualBidPrice) FILTER (isfinite(actualBidPrice)) AS meanPrice,
    max(actualBidPrice) FILTER (isfinite(actualBidPrice)) AS maxPrice
FROM flat_responses
WHERE eventDay IS NOT NULL
GROUP BY actualNetworkId, eventDay, hour
