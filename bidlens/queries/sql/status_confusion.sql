-- uses: current_scores
SELECT
    actualResponseStatus,
    likelyStatus,
    count(*) AS responses,
    count(*) / sum(count(*)) OVER (PARTITION BY actualResponseStatus) AS shareOfActual,
    avg(-ln(greatest(probabilities[actualResponseStatus + 1], 1e-15))) AS logLoss
FROM current_scores
WHERE actualResponseStatus IS NOT NULL
GROUP BY actualResponseStatus, likelyStatus
