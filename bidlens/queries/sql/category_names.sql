-- The 35 category columns in table order. The first 31 belong to the request.
SELECT feature, place
FROM unnest([
    'ageInt', 'adFormat', 'auctionTypeInt', 'connectionTypeInt', 'inventoryTypeInt',
    'actualCity', 'actualCountryCode', 'actualBundleId', 'contentId', 'dealId',
    'actualDeviceIDType', 'actualDeviceId', 'deviceOsInt', 'actualDeviceOsVersion',
    'actualSize', 'storeCategory', 'sdkVersion', 'month', 'dayOfMonth', 'hour', 'minute',
    'dayofweek', 'locationTypeInt', 'actualLanguage', 'actualLatitude', 'actualLongitude',
    'actualOsAndVersion', 'publisherId', 'actualRegion', 'actualCarrier', 'placmentId',
    'actualCampaignId', 'actualCreativeId', 'actualSeatId', 'actualNetworkId'
]) WITH ORDINALITY AS names (feature, place)
