-- uses: all_bids
SELECT actualBidPrice AS label, * EXCLUDE (actualBidPrice)
FROM all_bids
WHERE GDPRConsent IS NOT NULL AND dontTrack IS NOT NULL AND actualResponseStatus IS NOT NULL
    AND isfinite(clearPrice) AND isfinite(floorPrice) AND isfinite(actualBidPrice)
