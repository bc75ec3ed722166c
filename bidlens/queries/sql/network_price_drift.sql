-- uses: auction_bids
SELECT
    actualNetworkId,
    today AS eventDay,
    count(*) FILTER (isToday) AS responses,
    count(*) FILTER (isToday AND actualResponseStatus <= 6) / responses AS bidRate,
    avg(actualBidPrice) FILTER (isToday) AS meanPrice,
    count(*) FILTER (NOT isToday) AS windowResponses,
    count(*) FILTER (NOT isToday AND actualResponseStatus <= 6) / nullif(windowResponses, 0)
        AS windowBidRate,
    avg(actualBidPrice) FILTER (NOT isToday) AS windowMeanPrice,
    meanPrice / nullif(windowMeanPrice, 0) AS priceRatio
FROM (
    SELECT actualNetworkId, today, eventDay = today AS isToday, actualResponseStatus, actualBidPrice
    FROM (SELECT DISTINCT actualNetworkId, eventDay AS today FROM auction_bids)
    JOIN auction_bids USING (actualNetworkId)
    WHERE today - eventDay BETWEEN 0 AND 14
)
GROUP BY actualNetworkId, today
