-- uses: current_scores
SELECT sessionId, eventDay, actualNetworkId, actualBidPrice, predictedPrice FROM current_scores
