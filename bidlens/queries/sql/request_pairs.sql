-- Each incoming request once for each demand network.
-- uses: numbered_requests
SELECT row_number() OVER () AS rowId, *
FROM (
    SELECT
        * RENAME (rowId AS requestId),
        unnest((
            SELECT list(networkId) FROM ad_networks WHERE bidderGroup IN ('RTB', 'Non-RTB', 'PMN')
        )) AS actualNetworkId
    FROM numbered_requests
)
