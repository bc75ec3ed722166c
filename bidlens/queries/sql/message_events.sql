-- The valid messages as a source of events, with the fields that flat bids are made from.
-- uses: checked_messages
SELECT topicPartition, messageOffset, NULL::DATE AS day, false AS live, unnest(from_json(event, '{
    "sessionId": "BIGINT", "eventTimestamp": "BIGINT", "adFormat": "BIGINT",
    "GDPRConsent": "BOOLEAN", "age": "TEXT", "auctionType": "TEXT", "bundleId": "TEXT",
    "carrier": "TEXT", "city": "TEXT", "connectionType": "TEXT", "contentId": "BIGINT",
    "countryCode": "TEXT", "dealId": "TEXT", "deviceIDType": "TEXT", "deviceId": "TEXT",
    "deviceOs": "TEXT", "deviceOsVersion": "TEXT", "dnt": "BOOLEAN", "floorPrice": "DOUBLE",
    "gender": "TEXT", "iabLocationType": "TEXT", "inventoryType": "TEXT", "language": "TEXT",
    "latitude": "TEXT", "longitude": "TEXT", "networkInstancePlacementId": "BIGINT",
    "osAndVersion": "TEXT", "publisherId": "BIGINT", "region": "TEXT", "size": "TEXT",
    "storeCategories": ["TEXT"], "version": "TEXT", "eventType": "TEXT", "sdkEvent": "BOOLEAN",
    "winnerBidderGroup": "TEXT", "adNetworkId": "BIGINT", "winBid": "DOUBLE",
    "clearPrice": "DOUBLE", "extractedCampaignId": "TEXT", "creativeId": "TEXT",
    "seatId": "TEXT",
    "bids": [{
        "networkId": "BIGINT", "responseStatus": "TEXT", "price": "DOUBLE",
        "campaignID": "TEXT", "creativeID": "TEXT", "seatId": "TEXT"
    }]
}'))
FROM checked_messages
WHERE verdict = 'ok'
