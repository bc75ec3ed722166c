-- uses: message_events as source_events, timed_events
SELECT
    day,
    hour,
    count(*) AS events,
    count(DISTINCT sessionId) AS sessions,
    coalesce(sum(len(bids)), 0)::BIGINT AS bidElements,
    count(*) FILTER (isEarly AND day < '2024-03-13') AS compactedRows,
    -- This holds as long as no folder reaches the size of a compacted file.
    least(compactedRows, 1) AS compactedFiles
FROM (
    SELECT day, hour, sessionId, bids, true AS isEarly FROM auction_events
    UNION ALL
    SELECT eventDay, hour, sessionId, bids, epoch(appendedAt) < epoch(DATE '2024-03-13')
    FROM timed_events JOIN auction_messages USING (topicPartition, messageOffset)
)
GROUP BY day, hour
