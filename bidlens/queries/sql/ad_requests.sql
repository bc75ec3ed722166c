-- uses: event_context
SELECT sessionId, eventTimestamp, dateTime, eventDay, month, dayOfMonth, hour, minute, dayofweek
FROM event_context
WHERE isRequest
