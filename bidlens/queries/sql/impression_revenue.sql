-- uses: timed_events
SELECT
    eventDay,
    publisherId,
    count(*) AS impressions,
    coalesce(sum(gross), 0) AS revenue,
    1000 * revenue / impressions AS ecpm
FROM (
    SELECT DISTINCT
        sessionId, eventTimestamp, eventDay, publisherId,
        if(isfinite(iaGross), iaGross, NULL) AS gross
    FROM timed_events
    WHERE eventType = 'IMPRESSION' AND billable
)
GROUP BY eventDay, publisherId
