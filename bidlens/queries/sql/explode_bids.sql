SELECT
    sessionId, eventTimestamp, position::INT AS position,
    bid.networkId, bid.responseStatus, bid.price, bid.campaignID, bid.creativeID, bid.seatId
FROM (
    SELECT sessionId, eventTimestamp, position, bids[position + 1] AS bid
    FROM auction_events, unnest(if(len(bids) > 0, range(len(bids)), [NULL])) AS places (position)
    WHERE eventType = 'AD_REQUEST' AND NOT sdkEvent
)
