-- uses: labelled_bids, window_bids
WITH training AS (
    SELECT *
    FROM window_bids
    WHERE runDate = DATE '2024-03-12'
        AND GDPRConsent IS NOT NULL AND dontTrack IS NOT NULL AND actualResponseStatus IS NOT NULL
        AND isfinite(clearPrice) AND isfinite(floorPrice) AND isfinite(actualBidPrice)
)
SELECT
    actualNetworkId, label, clearPrice, floorPrice, actualResponseStatus,
    coalesce(
        (clearPrice - (SELECT avg(clearPrice) FROM training))
        / (SELECT nullif(stddev_samp(clearPrice), 0) FROM training),
        0
    ) AS clearPriceZ,
    coalesce(
        (floorPrice - (SELECT avg(floorPrice) FROM training))
        / (SELECT nullif(stddev_samp(floorPrice), 0) FROM training),
        0
    ) AS floorPriceZ,
    coalesce(
        (actualResponseStatus - (SELECT avg(actualResponseStatus) FROM training))
        / (SELECT nullif(stddev_samp(actualResponseStatus), 0) FROM training),
        0
    ) AS actualResponseStatusZ
FROM labelled_bids
