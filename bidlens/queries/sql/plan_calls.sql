-- uses: best_floors
SELECT
    best_floors.* EXCLUDE (requestId),
    actualNetworkId AS networkId,
    predictedPrice,
    bidProbability,
    likelyStatus,
    bidProbability >= 0.2 AND predictedPrice >= 0.5 AS send,
    CASE WHEN bidProbability < 0.2 THEN 'no_bid' WHEN NOT send THEN 'low_price' END AS reason
FROM best_floors JOIN current_scores USING (requestId)
WHERE current_scores.floorPrice = chosenFloor
