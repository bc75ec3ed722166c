-- The log as a source of events.
SELECT * EXCLUDE (hour), false AS live FROM auction_events
