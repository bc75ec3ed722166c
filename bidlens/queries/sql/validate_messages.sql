-- uses: checked_messages
SELECT topicPartition, messageOffset, verdict, (event ->> 'sessionId')::BIGINT AS sessionId
FROM checked_messages
