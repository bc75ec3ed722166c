-- Winning and losing bids, repeats included, after their folder day, auction, event day and side.
-- uses: event_context
SELECT
    day, sessionId, eventDay, isWinner,
    GDPRConsent, ageInt, adFormat, dontTrack, auctionTypeInt, connectionTypeInt, genderBool,
    inventoryTypeInt, actualCity, actualCountryCode, clearPrice, floorPrice, actualBundleId,
    contentId, dealId, actualDeviceIDType, actualDeviceId, deviceOsInt, actualDeviceOsVersion,
    actualSize, storeCategory, sdkVersion, month, dayOfMonth, hour, minute, dayofweek,
    locationTypeInt, actualLanguage, actualLatitude, actualLongitude, actualOsAndVersion,
    publisherId, actualRegion, actualCarrier, placmentId,
    coalesce(nullif(if(isWinner, extractedCampaignId, bid.campaignID), ''), 'None')
        AS actualCampaignId,
    coalesce(nullif(if(isWinner, creativeId, bid.creativeID), ''), 'None') AS actualCreativeId,
    coalesce(nullif(if(isWinner, seatId, bid.seatId), ''), 'None') AS actualSeatId,
    if(isWinner, adNetworkId, bid.networkId) AS actualNetworkId,
    if(isWinner, winBid, bid.price) AS actualBidPrice,
    list_position(
        [
            'Won', 'BelowFloorPrice', 'LostOnPrice', 'BlockedOnCampaign', 'BlockedOnCreative',
            'BlockedCategory', 'BlockedOnCreativeAttribute', 'HTTPError', 'Timeout', 'NoBid',
            'Capped', 'InvalidResponse'
        ],
        if(isWinner, 'Won', bid.responseStatus)
    ) - 1 AS actualResponseStatus
FROM (
    SELECT * EXCLUDE (bids), true AS isWinner FROM event_context WHERE isRequest AND won
    UNION ALL BY NAME
    SELECT * EXCLUDE (bids), false AS isWinner, unnest(bids) AS bid
    FROM event_context
    WHERE isRequest
)
WHERE isWinner OR (
    bid.networkId NOT BETWEEN 628 AND 635 AND bid.networkId <> 689
    AND bid.responseStatus NOT IN ('BidNetworkOutOptimization', 'DemandQpsThrottling')
)
