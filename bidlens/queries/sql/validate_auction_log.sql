-- uses: event_context
SELECT
    day,
    count(*) AS events,
    count(*) FILTER (sessionId IS NULL) AS noSession,
    count(*) FILTER (eventType IS NULL OR sdkEvent IS NULL) AS noKind,
    count(*) FILTER (dateTime IS NULL) AS noTime,
    count(*) FILTER (eventDay <> day) AS otherDay,
    count(*) FILTER (age <> '' AND ageInt IS NULL) AS badAge,
    count(*) FILTER (
        len([p FOR p IN [floorPrice, clearPrice, winBid] IF p < 0 OR NOT isfinite(p)]) > 0
    ) AS badPrice,
    count(*) FILTER (
        len([1 FOR b IN bids IF b.networkId IS NULL OR b.responseStatus IS NULL]) > 0
    ) AS badBid,
    count(*) - count(DISTINCT row(sessionId, eventType, sdkEvent, eventTimestamp)) AS repeats
FROM event_context
GROUP BY day
