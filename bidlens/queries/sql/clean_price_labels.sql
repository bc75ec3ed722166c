-- The price of each priced response that is no outlier, once with each of its category values.
-- uses: remove_outliers, category_names
SELECT feature, boxed[1] AS label, price
FROM (
    UNPIVOT (SELECT [COLUMNS(*)::TEXT], actualBidPrice AS price FROM remove_outliers)
    ON COLUMNS(* EXCLUDE (price)) INTO NAME feature VALUE boxed
)
JOIN category_names USING (feature)
WHERE price IS NOT NULL
