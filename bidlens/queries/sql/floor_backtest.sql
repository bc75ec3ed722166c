-- uses: auction_bids
WITH offers AS (
    SELECT
        placmentId,
        auctionTypeInt,
        list(actualBidPrice ORDER BY actualBidPrice DESC)
            FILTER (actualResponseStatus <= 2 AND actualBidPrice IS NOT NULL) AS prices
    FROM auction_bids
    WHERE sessionId IS NOT NULL AND placmentId IS NOT NULL
    GROUP BY sessionId, placmentId, auctionTypeInt
),
results AS (
    SELECT
        placmentId,
        candidateFloor,
        count(*) AS auctions,
        count(*) FILTER (prices[1] > candidateFloor) AS filled,
        filled / auctions AS fillRate,
        sum(CASE
            WHEN (prices[1] > candidateFloor) IS NOT TRUE THEN 0
            WHEN auctionTypeInt = 1 THEN greatest(candidateFloor, prices[2])
            ELSE prices[1]
        END) AS revenue
    FROM (SELECT *, unnest([0.1, 0.25, 0.5, 1, 2]::DOUBLE[]) AS candidateFloor FROM offers)
    GROUP BY placmentId, candidateFloor
)
SELECT
    *,
    row_number() OVER (PARTITION BY placmentId ORDER BY round(revenue, 6) DESC, candidateFloor) = 1
        AS isBest
FROM results
