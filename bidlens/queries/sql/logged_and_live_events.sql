-- The log and the incoming requests as one source of events.
SELECT * EXCLUDE (hour), false AS live FROM auction_events
UNION ALL BY NAME
SELECT *, true AS live FROM incoming_requests
