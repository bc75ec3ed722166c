-- uses: event_context
SELECT
    *,
    CASE
        WHEN winBid IS NULL THEN 'no_price'
        WHEN winBid < floorPrice THEN 'below_floor'
        WHEN runnerUp > winBid THEN 'outbid'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT
        sessionId,
        adNetworkId,
        if(isfinite(floorPrice), floorPrice, NULL) AS floorPrice,
        if(isfinite(winBid), winBid, NULL) AS winBid,
        list_max([b.price FOR b IN bids IF b.responseStatus = 'LostOnPrice' AND isfinite(b.price)])
            AS runnerUp
    FROM event_context
    WHERE isRequest AND won
)
