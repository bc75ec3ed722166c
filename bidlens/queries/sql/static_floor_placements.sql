-- uses: auction_outcomes
SELECT
    placmentId,
    count(*) AS auctions,
    count(DISTINCT floorPrice) AS distinctFloors,
    min(floorPrice) AS minFloor,
    max(floorPrice) AS maxFloor,
    distinctFloors = 1 AND count(floorPrice) >= 2 AS isStatic,
    avg(won::INT) AS fillRate,
    avg(winBid) AS meanWinBid,
    avg(winBid - floorPrice) AS meanHeadroom
FROM auction_outcomes
WHERE placmentId IS NOT NULL
GROUP BY placmentId
