-- uses: all_bids, category_names
SELECT
    feature,
    label,
    count(*) AS frequency,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INT AS labelIndex
FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM all_bids) ON COLUMNS(*) INTO NAME feature VALUE label)
JOIN category_names USING (feature)
GROUP BY feature, label
