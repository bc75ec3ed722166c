-- uses: auction_bids
SELECT row_number() OVER () AS rowId, * FROM auction_bids
