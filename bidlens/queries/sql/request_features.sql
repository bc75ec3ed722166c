-- uses: event_context
SELECT
    sessionId,
    GDPRConsent, ageInt, adFormat, dontTrack, auctionTypeInt, connectionTypeInt, genderBool,
    inventoryTypeInt, actualCity, actualCountryCode, clearPrice, floorPrice, actualBundleId,
    contentId, dealId, actualDeviceIDType, actualDeviceId, deviceOsInt, actualDeviceOsVersion,
    actualSize, storeCategory, sdkVersion, month, dayOfMonth, hour, minute, dayofweek,
    locationTypeInt, actualLanguage, actualLatitude, actualLongitude, actualOsAndVersion,
    publisherId, actualRegion, actualCarrier, placmentId
FROM event_context
WHERE isRequest
