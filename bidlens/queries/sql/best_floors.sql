-- Each incoming request's floor with the highest expected value.
-- uses: floor_pairs as scored_rows, current_scores
WITH best AS (
    SELECT
        requestId,
        floorPrice AS floor,
        if(predictedPrice > floorPrice, bidProbability * predictedPrice, 0) AS value,
        if(predictedPrice > floorPrice, actualNetworkId, NULL) AS bestNetworkId
    FROM current_scores
    QUALIFY row_number() OVER (
        PARTITION BY requestId ORDER BY value DESC, floor, bestNetworkId NULLS LAST
    ) = 1
)
SELECT
    rowId AS requestId, sessionId, eventTimestamp, floorPrice,
    coalesce(floor, 0.1) AS chosenFloor, coalesce(value, 0) AS expectedValue, bestNetworkId
FROM numbered_requests LEFT JOIN best ON rowId = best.requestId
