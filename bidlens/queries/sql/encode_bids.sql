-- uses: indexed_rows
SELECT
    GDPRConsent, dontTrack, genderBool, clearPrice, floorPrice, actualBidPrice,
    actualResponseStatus,
    indexes[1] AS ageIntI, indexes[2] AS adFormatI, indexes[3] AS auctionTypeIntI,
    indexes[4] AS connectionTypeIntI, indexes[5] AS inventoryTypeIntI,
    indexes[6] AS actualCityI, indexes[7] AS actualCountryCodeI, indexes[8] AS actualBundleIdI,
    indexes[9] AS contentIdI, indexes[10] AS dealIdI, indexes[11] AS actualDeviceIDTypeI,
    indexes[12] AS actualDeviceIdI, indexes[13] AS deviceOsIntI,
    indexes[14] AS actualDeviceOsVersionI, indexes[15] AS actualSizeI,
    indexes[16] AS storeCategoryI, indexes[17] AS sdkVersionI, indexes[18] AS monthI,
    indexes[19] AS dayOfMonthI, indexes[20] AS hourI, indexes[21] AS minuteI,
    indexes[22] AS dayofweekI, indexes[23] AS locationTypeIntI, indexes[24] AS actualLanguageI,
    indexes[25] AS actualLatitudeI, indexes[26] AS actualLongitudeI,
    indexes[27] AS actualOsAndVersionI, indexes[28] AS publisherIdI,
    indexes[29] AS actualRegionI, indexes[30] AS actualCarrierI, indexes[31] AS placmentIdI,
    indexes[32] AS actualCampaignIdI, indexes[33] AS actualCreativeIdI,
    indexes[34] AS actualSeatIdI, indexes[35] AS actualNetworkIdI,
    (SELECT sum(labels + 1) FROM vocabulary_sizes)::INT AS width
FROM indexed_rows
