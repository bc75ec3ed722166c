-- uses: auction_bids
WITH quartiles AS (
    SELECT quantile_cont(actualBidPrice, 0.25) AS q1, quantile_cont(actualBidPrice, 0.75) AS q3
    FROM auction_bids
)
SELECT *
FROM auction_bids
WHERE actualBidPrice IS NULL OR actualBidPrice
    BETWEEN (SELECT round(q1 - 1.5 * (q3 - q1), 9) FROM quartiles)
    AND (SELECT round(q3 + 1.5 * (q3 - q1), 9) FROM quartiles)
