-- The vocabulary of each of two run dates.
-- uses: window_bids, category_names
SELECT
    runDate,
    feature,
    label,
    count(*) AS frequency,
    (row_number() OVER (PARTITION BY runDate, feature ORDER BY count(*) DESC, label) - 1)::INT
        AS labelIndex
FROM (
    UNPIVOT (SELECT runDate, COLUMNS(* EXCLUDE (runDate))::TEXT FROM window_bids)
    ON COLUMNS(* EXCLUDE (runDate)) INTO NAME feature VALUE label
)
JOIN category_names USING (feature)
GROUP BY runDate, feature, label
