-- The distinct responses, each with the first day folder that holds it.
-- uses: flat_responses
SELECT * EXCLUDE (day), min(day) AS firstFolder
FROM (
    SELECT * EXCLUDE (isWinner) REPLACE (
        if(isfinite(clearPrice), clearPrice, NULL) AS clearPrice,
        if(isfinite(floorPrice), floorPrice, NULL) AS floorPrice,
        if(isfinite(actualBidPrice), actualBidPrice, NULL) AS actualBidPrice
    )
    FROM flat_responses
)
GROUP BY ALL
