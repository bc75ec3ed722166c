-- uses: current_scores
SELECT
    minPrice,
    actualNetworkId,
    count(*) AS responses,
    count(*) FILTER (withheld) AS skipped,
    count(*) FILTER (won) AS wins,
    count(*) FILTER (won AND withheld) AS lostWins,
    coalesce(sum(actualBidPrice) FILTER (won), 0) AS winValue,
    coalesce(sum(actualBidPrice) FILTER (won AND withheld), 0) AS lostValue
FROM (
    SELECT
        *,
        actualResponseStatus = 0 AS won,
        bidProbability < 0.2 OR predictedPrice < minPrice AS withheld
    FROM (SELECT *, unnest([0, 0.25, 0.5, 1, 2]::DOUBLE[]) AS minPrice FROM current_scores)
)
GROUP BY minPrice, actualNetworkId
