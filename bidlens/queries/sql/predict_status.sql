-- uses: current_scores
SELECT
    sessionId, eventDay, actualNetworkId, actualResponseStatus,
    likelyStatus, bidProbability, probabilities[10] AS noBidProbability
FROM current_scores
