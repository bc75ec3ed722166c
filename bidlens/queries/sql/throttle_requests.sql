-- uses: score_requests
SELECT
    sessionId,
    networkId,
    predictedPrice,
    bidProbability,
    bidProbability >= 0.2 AND predictedPrice >= 0.5 AS send,
    CASE WHEN bidProbability < 0.2 THEN 'no_bid' WHEN NOT send THEN 'low_price' END AS reason
FROM score_requests
