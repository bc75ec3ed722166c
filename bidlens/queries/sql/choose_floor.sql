-- uses: best_floors
SELECT * EXCLUDE (requestId) FROM best_floors
