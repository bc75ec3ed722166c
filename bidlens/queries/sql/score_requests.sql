-- uses: request_pairs as scored_rows, current_scores
SELECT
    sessionId, eventTimestamp, floorPrice, actualNetworkId AS networkId,
    predictedPrice, bidProbability, likelyStatus
FROM current_scores
