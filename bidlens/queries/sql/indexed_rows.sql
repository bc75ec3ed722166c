-- The rows of the table "numbered_rows" with the list of their category indexes.
-- uses: numbered_bids as numbered_rows, vocabulary_sizes
SELECT *
FROM numbered_rows JOIN (
    SELECT rowId, list(coalesce(labelIndex, labels)::INT ORDER BY place) AS indexes
    FROM (
        SELECT rowId, feature, boxed[1] AS label
        FROM (
            UNPIVOT (SELECT rowId, [COLUMNS(* EXCLUDE (rowId))::TEXT] FROM numbered_rows)
            ON COLUMNS(* EXCLUDE (rowId)) INTO NAME feature VALUE boxed
        )
    )
    JOIN vocabulary_sizes USING (feature)
    LEFT JOIN category_vocabulary USING (feature, label)
    GROUP BY rowId
) USING (rowId)
