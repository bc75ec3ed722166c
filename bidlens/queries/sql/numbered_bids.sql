-- uses: all_bids
SELECT row_number() OVER () AS rowId, * FROM all_bids
