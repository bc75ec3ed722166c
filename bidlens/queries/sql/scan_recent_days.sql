SELECT day, hour, sessionId, eventType, sdkEvent, eventTimestamp, len(bids)::INT AS bidCount
FROM auction_events
WHERE day = DATE '2024-03-11'
