-- uses: category_vocabulary
SELECT feature, labelIndex, label, frequency, 0::BIGINT AS foldedLabels
FROM category_vocabulary
WHERE labelIndex < 100
UNION ALL
SELECT
    feature,
    (count(*) FILTER (labelIndex < 100))::INT,
    NULL,
    (SELECT count(*) FROM all_bids) - coalesce(sum(frequency) FILTER (labelIndex < 100), 0)::BIGINT,
    count(*) FILTER (labelIndex >= 100)
FROM category_names LEFT JOIN category_vocabulary USING (feature)
GROUP BY feature
