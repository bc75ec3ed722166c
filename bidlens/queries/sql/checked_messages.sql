-- Each message with its verdict.
WITH objects AS (
    -- DuckDB accepts NaN, Infinity and trailing commas, which JSON doesn't have.
    SELECT
        *,
        CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
        AND NOT regexp_matches(
            regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
        ) AS isObject
    FROM auction_messages
),
payload_values AS (
    SELECT
        topicPartition, messageOffset, node.type, node.atom,
        replace(regexp_replace(node.fullkey[3:], '[0-9]+\]', ']', 'g'), '"', '') AS field
    FROM objects, json_tree(if(isObject, payload, NULL)) AS node
    WHERE node.type <> 'NULL'
),
misfits AS (
    SELECT DISTINCT topicPartition, messageOffset, true AS misfit
    FROM payload_values
    WHERE CASE
        WHEN field IN (
            'sessionId', 'adFormat', 'adNetworkId', 'bidOccurrences', 'bidResponses',
            'bidRequests', 'contentId', 'distributorId', 'eventTimestamp', 'occurrences',
            'publisherId', 'validBidResponses', 'winningDemandNetworkRank',
            'networkInstancePlacementId', 'mediationSessionId', 'sum_offsets',
            'bids[].networkId', 'bids[].rank', 'bids[].networkInstancePlacementId'
        ) THEN type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(atom AS BIGINT) IS NULL
        WHEN field IN (
            'clearPrice', 'fee', 'floorPrice', 'iaGross', 'iaNet', 'mediationGross',
            'publisherGross', 'publisherNet', 'winBid', 'winningNetworkEcpmOriginal',
            'bids[].price'
        ) THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN field IN (
            'GDPRConsent', 'billable', 'display', 'dnt', 'isOverriddenEcpmWinningNetwork',
            'isRankOverride', 'sdkEvent', 'video'
        ) THEN type <> 'BOOLEAN'
        WHEN field IN (
            'adomain', 'audiences', 'bids', 'iABCategories', 'storeCategories',
            'bids[].advertiserDomain'
        ) THEN type <> 'ARRAY'
        WHEN field = 'bids[]' THEN type <> 'OBJECT'
    END
)
SELECT
    topicPartition,
    messageOffset,
    CASE
        WHEN isObject IS NOT TRUE THEN 'malformed'
        WHEN misfit THEN 'wrong_type'
        WHEN (payload ->> 'eventTimestamp')::BIGINT BETWEEN -62135596800000 AND 253402300799999
            THEN 'ok'
        ELSE 'no_time'
    END AS verdict,
    if(verdict = 'ok', payload, NULL) AS event
FROM objects LEFT JOIN misfits USING (topicPartition, messageOffset)
