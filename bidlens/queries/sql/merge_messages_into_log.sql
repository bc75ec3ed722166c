-- uses: message_events as source_events, timed_events
WITH added AS (
    SELECT eventDay, hour, bids
    FROM timed_events AS message
    WHERE NOT EXISTS (
        SELECT 1
        FROM auction_events AS logged
        WHERE logged.sessionId IS NOT DISTINCT FROM message.sessionId
            AND logged.eventType IS NOT DISTINCT FROM message.eventType
            AND logged.sdkEvent IS NOT DISTINCT FROM message.sdkEvent
            AND logged.eventTimestamp = message.eventTimestamp
    )
    QUALIFY row_number() OVER (
        PARTITION BY sessionId, eventType, sdkEvent, eventTimestamp
        ORDER BY topicPartition, messageOffset
    ) = 1
)
SELECT
    day,
    hour,
    count(*) FILTER (NOT isNew) AS existingRows,
    count(*) FILTER (isNew) AS addedRows,
    coalesce(sum(len(bids)), 0)::BIGINT AS bidElements
FROM (
    SELECT day, hour, bids, false AS isNew FROM auction_events
    UNION ALL
    SELECT eventDay, hour, bids, true FROM added
)
GROUP BY day, hour
