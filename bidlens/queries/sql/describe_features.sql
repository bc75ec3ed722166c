-- uses: labelled_bids
SELECT
    feature,
    count(x) AS count,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max
FROM unnest(['clearPrice', 'floorPrice', 'actualResponseStatus']) AS features (feature)
LEFT JOIN (
    UNPIVOT labelled_bids ON clearPrice, floorPrice, actualResponseStatus INTO NAME feature VALUE x
) USING (feature)
GROUP BY feature
