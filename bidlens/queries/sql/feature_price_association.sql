-- uses: clean_price_labels
WITH means AS (
    SELECT
        *,
        avg(price) OVER (PARTITION BY feature) AS overall,
        avg(price) OVER (PARTITION BY feature, label) AS own
    FROM clean_price_labels
),
shares AS (
    SELECT
        feature,
        count(*) AS n,
        count(DISTINCT [label]) AS groups,
        if(min(price) < max(price), sum((own - overall) ^ 2) / sum((price - overall) ^ 2), NULL)
            AS explained
    FROM means
    GROUP BY feature
)
SELECT
    feature,
    coalesce(groups, 0) AS groupCount,
    explained,
    1 - (1 - explained) * (n - 1) / nullif(n - groups, 0) AS adjusted
FROM category_names LEFT JOIN shares USING (feature)
