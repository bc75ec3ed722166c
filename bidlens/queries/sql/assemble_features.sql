-- uses: indexed_rows, feature_layout
SELECT
    actualBidPrice AS label,
    (SELECT sum(width) FROM feature_layout)::INT AS width,
    (
        [i FOR i IN range(6) IF scalars[i + 1] <> 0]
        || [starts[i + 6] + indexes[i] FOR i IN range(1, 36)]
    )::INT[] AS positions,
    [x FOR x IN scalars IF x <> 0] || [1::DOUBLE FOR i IN indexes] AS entries
FROM (
    SELECT
        *,
        [
            GDPRConsent::DOUBLE, dontTrack::DOUBLE, genderBool::DOUBLE,
            clearPrice, floorPrice, actualResponseStatus
        ] AS scalars,
        (SELECT list(firstPosition ORDER BY featureOrder) FROM feature_layout) AS starts
    FROM indexed_rows
)
WHERE isfinite(actualBidPrice) AND len([x FOR x IN scalars IF isfinite(x)]) = 6
