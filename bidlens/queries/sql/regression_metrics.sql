-- uses: price_models as models, model_scores
SELECT
    modelId,
    eventDay,
    count(*) AS pricedRows,
    avg(abs(price - actualBidPrice)) AS mae,
    avg((price - actualBidPrice) ^ 2) AS mse,
    avg(price - actualBidPrice) AS meanError,
    var_pop(actualBidPrice) AS baselineMse
FROM model_scores JOIN scored_rows USING (rowId)
WHERE actualBidPrice IS NOT NULL
GROUP BY modelId, eventDay
