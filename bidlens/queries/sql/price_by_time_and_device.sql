-- uses: clean_price_labels
SELECT
    feature,
    label,
    count(*) AS pricedRows,
    avg(price) AS meanPrice,
    stddev_samp(price) AS stdPrice,
    quantile_cont(price, 0.5) AS medianPrice
FROM clean_price_labels
WHERE feature IN ('month', 'dayOfMonth', 'hour', 'minute', 'dayofweek', 'actualSize', 'deviceOsInt')
GROUP BY feature, label
