-- uses: window_vocabularies
SELECT
    feature,
    label,
    max(labelIndex) FILTER (runDate = DATE '2024-03-11') AS oldIndex,
    max(labelIndex) FILTER (runDate = DATE '2024-03-12') AS newIndex,
    max(if(runDate = DATE '2024-03-11', frequency, 0)) AS oldFrequency,
    max(if(runDate = DATE '2024-03-12', frequency, 0)) AS newFrequency,
    CASE
        WHEN oldFrequency = 0 THEN 'added'
        WHEN newFrequency = 0 THEN 'removed'
        WHEN oldIndex = newIndex THEN 'same'
        ELSE 'moved'
    END AS change
FROM window_vocabularies
GROUP BY feature, label
