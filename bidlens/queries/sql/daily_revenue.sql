-- uses: auction_outcomes
SELECT
    eventDay,
    count(*) AS requests,
    count(*) FILTER (won) AS wins,
    wins / requests AS fillRate,
    coalesce(sum(winBid), 0) AS winBidSum,
    avg(winBid) AS meanWinBid
FROM auction_outcomes
GROUP BY eventDay
