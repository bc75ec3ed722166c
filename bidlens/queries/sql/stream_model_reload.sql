-- uses: price_models as models, request_pairs as scored_rows, model_scores
WITH in_force AS (
    SELECT rowId, modelId, price
    FROM model_scores JOIN models USING (modelId) JOIN scored_rows USING (rowId)
    WHERE epoch_us(publishedAt) <= epoch_us(dateTime)
    QUALIFY row_number() OVER (PARTITION BY rowId ORDER BY publishedAt DESC, modelId DESC) = 1
)
SELECT sessionId, eventTimestamp, actualNetworkId AS networkId, modelId, price AS predictedPrice
FROM scored_rows LEFT JOIN in_force USING (rowId)
