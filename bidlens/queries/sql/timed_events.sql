-- The rows of the table "source_events" with their UTC time and calendar parts.
-- uses: logged_events as source_events
SELECT
    *,
    dateTime::DATE AS eventDay,
    month(dateTime)::INT AS month,
    day(dateTime)::INT AS dayOfMonth,
    hour(dateTime)::INT AS hour,
    minute(dateTime)::INT AS minute,
    (dayofweek(dateTime) + 1)::INT AS dayofweek
FROM (
    SELECT
        *,
        epoch_ms(
            if(eventTimestamp BETWEEN -62135596800000 AND 253402300799999, eventTimestamp, NULL)
        ) AS dateTime
    FROM source_events
)
