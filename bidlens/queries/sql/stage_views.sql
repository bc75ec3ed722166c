-- uses: ad_requests, request_features, winning_bids, explode_bids, losing_bids, labelled_bids
SELECT 'raw_events' AS stage, count(*) AS rowCount FROM auction_events
UNION ALL SELECT 'ad_requests', count(*) FROM ad_requests
UNION ALL SELECT 'request_features', count(*) FROM request_features
UNION ALL SELECT 'winning_bids', count(*) FROM winning_bids
UNION ALL SELECT 'explode_bids', count(*) FROM explode_bids
UNION ALL SELECT 'losing_bids', count(*) FROM losing_bids
UNION ALL SELECT 'all_bids', count(*) FROM all_bids
UNION ALL SELECT 'encode_bids', count(*) FROM all_bids
UNION ALL SELECT 'labelled_bids', count(*) FROM labelled_bids
