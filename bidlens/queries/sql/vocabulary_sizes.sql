-- Each category column's number of labels.
-- uses: category_vocabulary
SELECT feature, place, count(label) AS labels
FROM category_names LEFT JOIN category_vocabulary USING (feature)
GROUP BY feature, place
