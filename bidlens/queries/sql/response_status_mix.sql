-- uses: auction_bids
SELECT
    actualNetworkId,
    actualCountryCode,
    adFormat,
    count(*) AS responses,
    count(*) FILTER (actualResponseStatus = 0) AS wins,
    count(*) FILTER (actualResponseStatus = 1) AS belowFloor,
    count(*) FILTER (actualResponseStatus = 2) AS lostOnPrice,
    count(*) FILTER (actualResponseStatus BETWEEN 3 AND 6) AS blocked,
    count(*) FILTER (actualResponseStatus IN (7, 8, 11)) AS failed,
    count(*) FILTER (actualResponseStatus = 9) AS noBid,
    count(*) FILTER (actualResponseStatus = 10) AS capped,
    count(*) FILTER (actualResponseStatus IS NULL) AS unknownStatus,
    (wins + belowFloor + lostOnPrice + blocked) / responses AS bidRate
FROM auction_bids
GROUP BY actualNetworkId, actualCountryCode, adFormat
