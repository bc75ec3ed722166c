-- Every event with the context features added to its fields.
-- uses: timed_events
SELECT
    *,
    coalesce(eventType = 'AD_REQUEST' AND NOT sdkEvent, false) AS isRequest,
    coalesce(winnerBidderGroup IN ('RTB', 'Non-RTB', 'PMN') AND adFormat IN (1, 2, 4), false)
        AS won,
    try_cast(regexp_extract(age, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INT) AS ageInt,
    dnt AS dontTrack,
    networkInstancePlacementId AS placmentId,
    gender IS NOT DISTINCT FROM 'M' AS genderBool,
    (deviceOs IS NOT DISTINCT FROM 'Android')::INT AS deviceOsInt,
    coalesce(
        list_position(['First place price', 'Second place price', 'Fixed price'], auctionType) - 1,
        3
    ) AS auctionTypeInt,
    coalesce(list_position(['UNKNOWN', 'WIFI', '3G'], connectionType) - 1, 3) AS connectionTypeInt,
    coalesce(
        list_position(['Video', 'Display', 'VideoAndDisplay', 'None'], inventoryType) - 1, 4
    ) AS inventoryTypeInt,
    coalesce(
        list_position(['GPS/Location Services', 'IP Address', 'User provided'], iabLocationType), 4
    ) - 1 AS locationTypeInt,
    coalesce(nullif(city, ''), 'None') AS actualCity,
    coalesce(nullif(countryCode, ''), 'None') AS actualCountryCode,
    coalesce(nullif(bundleId, ''), 'None') AS actualBundleId,
    coalesce(nullif(deviceIDType, ''), 'None') AS actualDeviceIDType,
    coalesce(nullif(deviceId, ''), 'None') AS actualDeviceId,
    coalesce(nullif(deviceOsVersion, ''), 'None') AS actualDeviceOsVersion,
    coalesce(nullif(size, ''), 'None') AS actualSize,
    coalesce(nullif(storeCategories[1], ''), 'None') AS storeCategory,
    coalesce(nullif(version, ''), 'None') AS sdkVersion,
    coalesce(nullif(language, ''), 'None') AS actualLanguage,
    coalesce(nullif(latitude, ''), 'None') AS actualLatitude,
    coalesce(nullif(longitude, ''), 'None') AS actualLongitude,
    coalesce(nullif(osAndVersion, ''), 'None') AS actualOsAndVersion,
    coalesce(nullif(region, ''), 'None') AS actualRegion,
    coalesce(nullif(carrier, ''), 'None') AS actualCarrier
FROM timed_events
