-- uses: message_events as source_events, current_scores
SELECT
    eventDay,
    actualNetworkId,
    count(*) AS pricedRows,
    avg(abs(predictedPrice - actualBidPrice)) AS mae,
    avg((predictedPrice - actualBidPrice) ^ 2) AS mse,
    avg(predictedPrice - actualBidPrice) AS meanError
FROM current_scores
WHERE actualBidPrice IS NOT NULL
GROUP BY eventDay, actualNetworkId
