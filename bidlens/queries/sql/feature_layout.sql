-- uses: vocabulary_sizes
SELECT *, (sum(width) OVER (ORDER BY featureOrder) - width)::BIGINT AS firstPosition
FROM (
    SELECT feature, (place - 1)::INT AS featureOrder, NULL::BIGINT AS labels, 1::BIGINT AS width
    FROM unnest([
        'GDPRConsent', 'dontTrack', 'genderBool', 'clearPrice', 'floorPrice',
        'actualResponseStatus'
    ]) WITH ORDINALITY AS scalars (feature, place)
    UNION ALL
    SELECT feature, (place + 5)::INT, labels, labels + 1 FROM vocabulary_sizes
)
