-- uses: all_bids
SELECT
    actualNetworkId,
    hour,
    count(*) AS responses,
    count(*) FILTER (actualResponseStatus = 0) AS wins,
    wins / responses AS winShare,
    avg(actualBidPrice) FILTER (isfinite(actualBidPrice)) AS meanBid
FROM all_bids
GROUP BY actualNetworkId, hour
