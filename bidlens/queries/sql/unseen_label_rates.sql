-- uses: numbered_requests, window_vocabularies
WITH live_values AS (
    SELECT rowId, feature, boxed[1] AS label
    FROM (
        UNPIVOT (SELECT rowId, [COLUMNS(* EXCLUDE (rowId))::TEXT] FROM numbered_requests)
        ON COLUMNS(* EXCLUDE (rowId)) INTO NAME feature VALUE boxed
    )
),
known AS (SELECT * FROM window_vocabularies WHERE runDate = DATE '2024-03-12')
SELECT
    feature,
    count(rowId) AS requests,
    count(rowId) - count(label) AS nullValues,
    count(label) FILTER (frequency IS NULL) AS unseenValues,
    count(DISTINCT label) FILTER (frequency IS NULL) AS unseenLabels,
    (nullValues + unseenValues) / nullif(requests, 0) AS spareShare
FROM category_names LEFT JOIN live_values USING (feature) LEFT JOIN known USING (feature, label)
WHERE place <= 31
GROUP BY feature
