-- uses: event_context
SELECT DISTINCT
    sessionId, eventTimestamp, eventDay, publisherId, placmentId, adFormat,
    if(isfinite(floorPrice), floorPrice, NULL) AS floorPrice,
    won,
    if(won, adNetworkId, NULL) AS adNetworkId,
    if(won AND isfinite(winBid), winBid, NULL) AS winBid
FROM event_context
WHERE isRequest
