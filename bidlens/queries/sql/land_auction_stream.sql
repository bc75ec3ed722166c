-- uses: message_events as source_events, timed_events
SELECT
    topicPartition, messageOffset, eventDay AS day, hour,
    sessionId, eventType, eventTimestamp, city, winBid, len(bids)::INT AS bidCount
FROM timed_events
