-- uses: current_scores
SELECT
    actualNetworkId,
    least(floor(10 * bidProbability), 9)::INT AS band,
    count(*) AS responses,
    avg(bidProbability) AS meanProbability,
    avg((actualResponseStatus <= 6)::INT) AS bidRate,
    avg((bidProbability - (actualResponseStatus <= 6)::INT) ^ 2) AS brierScore
FROM current_scores
WHERE actualResponseStatus IS NOT NULL
GROUP BY actualNetworkId, band
