-- The table "scored_rows" with the scores of both current models.
-- uses: model_scores
SELECT *
FROM scored_rows
JOIN (SELECT rowId, price AS predictedPrice FROM model_scores WHERE target = 'price') USING (rowId)
JOIN (
    SELECT rowId, probabilities, likelyStatus, bidProbability
    FROM model_scores
    WHERE target = 'status'
) USING (rowId)
