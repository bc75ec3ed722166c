-- The scores of each model in the table "models" for each row of the table "scored_rows".
-- uses: current_models as models, numbered_responses as scored_rows
WITH layers AS (
    SELECT modelId, layer, list({'bias': bias, 'weights': weights} ORDER BY unit) AS units
    FROM model_units
    GROUP BY modelId, layer
),
row_values AS (
    SELECT rowId, feature, boxed[1] AS label
    FROM (
        UNPIVOT (SELECT rowId, [COLUMNS(* EXCLUDE (rowId))::TEXT] FROM scored_rows)
        ON COLUMNS(* EXCLUDE (rowId)) INTO NAME feature VALUE boxed
    )
),
label_totals AS (
    SELECT rowId, modelId, [
        sum(w[1]), sum(w[2]), sum(w[3]), sum(w[4]), sum(w[5]), sum(w[6]), sum(w[7]), sum(w[8]),
        sum(w[9]), sum(w[10]), sum(w[11]), sum(w[12]), sum(w[13]), sum(w[14]), sum(w[15]),
        sum(w[16]), sum(w[17]), sum(w[18]), sum(w[19]), sum(w[20]), sum(w[21]), sum(w[22]),
        sum(w[23]), sum(w[24]), sum(w[25]), sum(w[26]), sum(w[27]), sum(w[28]), sum(w[29]),
        sum(w[30]), sum(w[31]), sum(w[32]), sum(w[33]), sum(w[34]), sum(w[35]), sum(w[36]),
        sum(w[37]), sum(w[38]), sum(w[39]), sum(w[40]), sum(w[41]), sum(w[42]), sum(w[43]),
        sum(w[44]), sum(w[45]), sum(w[46]), sum(w[47]), sum(w[48]), sum(w[49]), sum(w[50]),
        sum(w[51]), sum(w[52]), sum(w[53]), sum(w[54]), sum(w[55]), sum(w[56]), sum(w[57]),
        sum(w[58]), sum(w[59]), sum(w[60]), sum(w[61]), sum(w[62]), sum(w[63]), sum(w[64])
    ] AS totals
    FROM (
        SELECT rowId, modelId, coalesce(weights, otherWeights) AS w
        FROM row_values
        JOIN model_features USING (feature)
        JOIN models USING (modelId)
        LEFT JOIN model_labels USING (modelId, feature, label)
    )
    GROUP BY rowId, modelId
),
layer1 AS (
    SELECT
        rowId,
        modelId,
        if(isfinite(floorPrice), (floorPrice - floorMean) / floorStd, 0) AS z,
        [greatest(0, u.bias + totals[i] + u.weights[1] * z) FOR u, i IN units] AS x
    FROM label_totals
    JOIN scored_rows USING (rowId)
    JOIN models USING (modelId)
    JOIN layers USING (modelId)
    WHERE layer = 1
),
layer2 AS (
    SELECT
        rowId, modelId, [greatest(0, u.bias + list_dot_product(u.weights, x)) FOR u IN units] AS x
    FROM layer1 JOIN layers USING (modelId)
    WHERE layer = 2
),
layer3 AS (
    SELECT rowId, modelId, [u.bias + list_dot_product(u.weights, x) FOR u IN units] AS x
    FROM layer2 JOIN layers USING (modelId)
    WHERE layer = 3
),
softmax AS (
    SELECT *, [power / list_sum(powers) FOR power IN powers] AS probabilities
    FROM (SELECT *, [exp(value - list_max(x)) FOR value IN x] AS powers FROM layer3)
)
SELECT
    rowId,
    modelId,
    target,
    x[1] AS price,
    probabilities,
    list_position(probabilities, list_max(probabilities)) - 1 AS likelyStatus,
    list_sum(probabilities[1:7]) AS bidProbability
FROM softmax JOIN models USING (modelId)
