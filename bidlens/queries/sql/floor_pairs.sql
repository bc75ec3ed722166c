-- Each pair of request and network once for each candidate floor, which replaces its own.
-- uses: request_pairs
SELECT row_number() OVER () AS rowId, *
FROM (
    SELECT * EXCLUDE (rowId, floorPrice), unnest([0.1, 0.25, 0.5, 1, 2]::DOUBLE[]) AS floorPrice
    FROM request_pairs
)
