-- uses: all_bids
SELECT * FROM all_bids
