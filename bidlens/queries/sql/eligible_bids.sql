-- uses: explode_bids
SELECT *
FROM explode_bids
WHERE networkId NOT BETWEEN 628 AND 635 AND networkId <> 689
    AND responseStatus NOT IN ('BidNetworkOutOptimization', 'DemandQpsThrottling')
