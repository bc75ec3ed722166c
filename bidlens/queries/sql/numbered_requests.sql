-- The incoming requests with their context.
-- uses: logged_and_live_events as source_events, event_context
SELECT
    row_number() OVER () AS rowId, sessionId, eventTimestamp, dateTime,
    GDPRConsent, ageInt, adFormat, dontTrack, auctionTypeInt, connectionTypeInt, genderBool,
    inventoryTypeInt, actualCity, actualCountryCode, floorPrice, actualBundleId, contentId,
    dealId, actualDeviceIDType, actualDeviceId, deviceOsInt, actualDeviceOsVersion, actualSize,
    storeCategory, sdkVersion, month, dayOfMonth, hour, minute, dayofweek, locationTypeInt,
    actualLanguage, actualLatitude, actualLongitude, actualOsAndVersion, publisherId,
    actualRegion, actualCarrier, placmentId
FROM event_context
WHERE live
