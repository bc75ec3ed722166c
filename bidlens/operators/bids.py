"""Flatten logged auctions into one row per network response.

An ad request stores its winner in top-level fields and the other responses in the ``bids`` array.
The two are filtered by different rules: bidder group and ad format filters apply only to winners,
while network id and status filters apply only to the responses listed in ``bids``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens import codes
from bidlens.functions.columns import all_of, built_once, fractional_columns
from bidlens.functions.hashing import fingerprint
from bidlens.functions.statuses import response_status_code
from bidlens.functions.values import fill_blank, finite_or_null, is_finite
from bidlens.operators.joins import split_duplicate_candidates
from bidlens.operators.requests import context_features, event_day_column, is_ad_request
from bidlens.operators.sampling import is_underpartitioned
from bidlens.schema import (
    CONTEXT_CATEGORIES,
    CONTEXT_COLUMNS,
    MONEY_COLUMNS,
    NETWORK,
    PRICE,
    STATUS,
    UNENCODED_COLUMNS,
)

# Fields of a listed response that are needed to build flat bids.
RESPONSE_FIELDS = (
    "networkId",
    "responseStatus",
    "price",
    "campaignID",
    "creativeID",
    "seatId",
)

# Context columns that are cheap to read and uniquely identify most requests.
_DUPLICATE_CANDIDATE_KEY = (
    "actualDeviceId",
    "placmentId",
    "month",
    "dayOfMonth",
    "hour",
    "minute",
)

_CONTEXT_HASH_COLUMNS = ("_context_high", "_context_low")
_ROW_HASH_COLUMNS = ("_row_high", "_row_low")


def has_demand_winner(
    groups: Sequence[str] = codes.DEMAND_GROUPS,
    formats: Sequence[int] = codes.DEMAND_FORMATS,
) -> Column:
    """Check whether a demand network won the request, as opposed to mediation or no winner."""
    return F.col("winnerBidderGroup").isin(*groups) & F.col("adFormat").isin(*formats)


def is_eligible_response(
    networks: Sequence[int] = codes.MEDIATION_NETWORKS,
    statuses: Sequence[str] = codes.SKIPPED_CALL_STATUSES,
) -> Column:
    """Check whether a listed response's network and status are both non-null and not excluded."""
    return _is_eligible(F.col, networks, statuses)


def explode_bids(events: DataFrame) -> DataFrame:
    """Return one raw row per listed response. A request with none yields one null response."""
    keys = ("sessionId", "eventTimestamp")
    return (
        events.filter(is_ad_request())
        .select(*keys, _listed_responses().alias("responses"))
        .select(*keys, F.posexplode_outer("responses").alias("position", "response"))
        .select(*keys, "position", "response.*")
    )


def eligible_bids(
    exploded: DataFrame,
    networks: Sequence[int] = codes.MEDIATION_NETWORKS,
    statuses: Sequence[str] = codes.SKIPPED_CALL_STATUSES,
) -> DataFrame:
    """Drop `explode_bids` rows whose network or status is null or among the given values."""
    return exploded.filter(is_eligible_response(networks, statuses))


def winning_bids(
    events: DataFrame,
    groups: Sequence[str] = codes.DEMAND_GROUPS,
    formats: Sequence[int] = codes.DEMAND_FORMATS,
) -> DataFrame:
    """Return the winning flat bid of each request matching the given bidder groups and formats."""
    return (
        events.filter(is_ad_request() & has_demand_winner(groups, formats))
        .select(*context_features(), _winner_as_response().alias("response"))
        .select(*CONTEXT_COLUMNS, "response.*")
        .select(*CONTEXT_COLUMNS, *_response_features())
    )


def losing_bids(events: DataFrame) -> DataFrame:
    """Return one flat bid per eligible listed response, regardless of the request's winner."""
    return (
        events.filter(is_ad_request())
        .select(*context_features(), _listed_responses().alias("responses"))
        .select(*CONTEXT_COLUMNS, F.inline_outer("responses"))
        .transform(eligible_bids)
        .select(*CONTEXT_COLUMNS, *_response_features())
    )


def flat_responses(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the union of `winning_bids` and `losing_bids` in one scan, keeping duplicates.

    ``keys`` are event columns to prepend to each output row.
    """
    return _flatten_responses(events, keys).drop(*_CONTEXT_HASH_COLUMNS)


def all_bids(
    events: DataFrame,
    *keys: Column | str,
    columns: Sequence[str] = (),
    rescan: bool = False
) -> DataFrame:
    """Build the flat bid table of distinct winning and losing bids with their request context.

    The table has no auction id and only minute precision, so identical responses from different
    auctions in the same minute are deduplicated unless they differ in the extra ``keys``. Passing
    a few ``columns`` gives the same rows as selecting them afterwards, with a much smaller shuffle.
    See `auction_bids` for ``rescan``.
    """
    if columns:
        return _deduplicate_by_fingerprint(_flatten_responses(events, keys), columns)
    requests = _select_ad_requests(events, keys, _flat_bid_list())
    return _deduplicate_bids(
        requests, _DUPLICATE_CANDIDATE_KEY if rescan and _is_large(events) else ()
    )


def auction_responses(events: DataFrame) -> DataFrame:
    """Return flat bids with ``sessionId`` and ``eventDay``, keeping duplicates.

    Non-finite prices are replaced with null.
    """
    return _flatten_by_auction(events).drop(*_CONTEXT_HASH_COLUMNS)


def auction_bids(
    events: DataFrame, columns: Sequence[str] = (), rescan: bool = False
) -> DataFrame:
    """Deduplicate `auction_responses` within each auction, so redelivered events count once.

    See `all_bids` for ``columns``. Use ``rescan`` for events read directly from files: the input
    is scanned three times, and only requests that may have duplicates are shuffled.
    """
    if columns:
        return _deduplicate_by_fingerprint(_flatten_by_auction(events), columns)
    prices = {
        name: finite_or_null(F.col(name)) for name in MONEY_COLUMNS if name != PRICE
    }
    responses = F.transform(
        "responses", lambda bid: bid.withField(PRICE, finite_or_null(bid[PRICE]))
    )
    requests = _select_ad_requests(
        events, ["sessionId", event_day_column()], _flat_bid_list()
    )
    cleaned = requests.withColumns({**prices, "responses": responses})
    return _deduplicate_bids(
        cleaned, ["sessionId"] if rescan and _is_large(events) else ()
    )


def filter_priced_bids(bids: DataFrame) -> DataFrame:
    """Keep the `auction_bids` rows with a non-null price."""
    return bids.filter(F.col(PRICE).isNotNull())


def filter_known_status(bids: DataFrame) -> DataFrame:
    """Keep the flat bids with a non-null status code."""
    return bids.filter(F.col(STATUS).isNotNull())


def drop_incomplete(
    bids: DataFrame, columns: Sequence[str] = UNENCODED_COLUMNS
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``.

    Categorical columns aren't checked by default, because encoding reserves an index for nulls.
    """
    fractional = fractional_columns(bids.schema)
    return bids.filter(
        all_of(
            is_finite(F.col(c)) if c in fractional else F.col(c).isNotNull()
            for c in columns
        )
    )


def with_label_column(bids: DataFrame, label: str = PRICE) -> DataFrame:
    """Rename the target column to ``label`` and put it first. All other columns are features."""
    return bids.select(
        F.col(label).alias("label"), *(c for c in bids.columns if c != label)
    )


def labelled_bids(bids: DataFrame) -> DataFrame:
    """Return the flat bids that are usable for training, with the bid price as the label."""
    return with_label_column(drop_incomplete(bids))


def _select_ad_requests(
    events: DataFrame, keys: Sequence[Column | str], *extra_cols: Column
) -> DataFrame:
    return events.filter(is_ad_request()).select(
        *keys, *context_features(), *extra_cols
    )


def _flatten_responses(events: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Prepend each request's winner to its responses and explode the array once.

    The context fingerprint is computed before the explode, and is pruned from the plan if unused.
    """
    requests = _select_ad_requests(events, keys, *_all_responses())
    requests = requests.select(
        "*", *fingerprint(CONTEXT_CATEGORIES, _CONTEXT_HASH_COLUMNS)
    )
    passthrough_cols = [
        name for name in requests.columns if name not in ("won", "responses")
    ]
    return (
        requests.select(
            "*", F.posexplode_outer("responses").alias("position", "response")
        )
        .select("*", "response.*")
        .filter(_is_flat_bid())
        .select(*passthrough_cols, *_response_features())
    )


def _flatten_by_auction(events: DataFrame) -> DataFrame:
    prices = {name: finite_or_null(F.col(name)) for name in MONEY_COLUMNS}
    return _flatten_responses(events, ["sessionId", event_day_column()]).withColumns(
        prices
    )


def _is_large(events: DataFrame) -> bool:
    """Check whether the input is large enough to benefit from rescanning.

    A small input is better shuffled in full, since that also distributes it across the cores.
    """
    return not is_underpartitioned(events)


def _deduplicate_bids(
    requests: DataFrame, duplicate_key: Sequence[str] = ()
) -> DataFrame:
    """Group requests by context and return one row per distinct element of ``responses``.

    The context makes up most of a flat bid, so it is shuffled once, before the explode. A group is
    one device's requests for one ad slot, minute and price, and duplicates are combined map-side.
    ``duplicate_key`` is a subset of the context: a request whose key is unique forms its own group
    and can skip the shuffle.
    """
    context_cols = [name for name in requests.columns if name != "responses"]
    unique, candidates = (
        split_duplicate_candidates(requests, duplicate_key)
        if duplicate_key
        else (None, requests)
    )
    # The aggregation is sort-based, so a leading hash column resolves nearly every comparison.
    context_hash = F.xxhash64(F.struct(*CONTEXT_CATEGORIES))
    groups = candidates.groupBy(context_hash, *context_cols).agg(
        F.sort_array(F.flatten(F.collect_set("responses"))).alias("responses")
    )
    if unique is not None:
        singleton_groups = unique.select(
            *context_cols, F.sort_array("responses").alias("responses")
        )
        groups = singleton_groups.union(groups.select(*context_cols, "responses"))
    distinct_bids = F.filter(
        "responses", lambda bid, i: ~bid.eqNullSafe(F.get("responses", i - 1))
    )
    return groups.select(*context_cols, F.inline(distinct_bids))


def _deduplicate_by_fingerprint(bids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate bids and select ``columns``, shuffling only those and a row fingerprint."""
    hash_inputs = [name for name in bids.columns if name not in CONTEXT_CATEGORIES]
    return (
        bids.select(*columns, *fingerprint(hash_inputs, _ROW_HASH_COLUMNS))
        .distinct()
        .drop(*_ROW_HASH_COLUMNS)
    )


@built_once
def _all_responses() -> tuple[Column, Column]:
    """Return the demand winner flag and an array of the winner followed by the other responses."""
    responses = F.concat(
        F.array(_winner_as_response()), F.coalesce(_listed_responses(), F.array())
    )
    return has_demand_winner().alias("won"), responses.alias("responses")


@built_once
def _flat_bid_list() -> Column:
    """Build the ``responses`` array, with the six response features of each eligible bid."""

    def should_include(response: Column, position: Column) -> Column:
        excluded = codes.MEDIATION_NETWORKS, codes.SKIPPED_CALL_STATUSES
        eligible = _is_eligible(response.getField, *excluded)
        return F.when(position == 0, has_demand_winner()).otherwise(eligible)

    def extract_features(response: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0, as grouping does for the context's price columns.
        fields = {name: response[name] for name in RESPONSE_FIELDS}
        return F.struct(
            *_build_response_features((fields | {"price": fields["price"] + 0.0}).get)
        )

    return F.transform(
        F.filter(_all_responses()[1], should_include), extract_features
    ).alias("responses")


def _is_eligible(
    get_field: Callable[[str], Column], networks: Sequence[int], statuses: Sequence[str]
) -> Column:
    network = get_field("networkId")
    status = get_field("responseStatus")
    is_complete = network.isNotNull() & status.isNotNull()
    return is_complete & ~network.isin(*networks) & ~status.isin(*statuses)


@built_once
def _is_flat_bid() -> Column:
    return F.when(F.col("position") == 0, F.col("won")).otherwise(
        is_eligible_response()
    )


@built_once
def _listed_responses() -> Column:
    """Rebuild the ``bids`` array field by field so that the Parquet scan prunes unused fields."""
    return F.arrays_zip(
        *(F.col("bids")[field].alias(field) for field in RESPONSE_FIELDS)
    )


@built_once
def _winner_as_response() -> Column:
    """Pack the winner's top-level fields into a struct with the schema of a listed response."""
    return F.struct(
        F.col("adNetworkId").alias("networkId"),
        F.lit("Won").alias("responseStatus"),
        F.col("winBid").alias("price"),
        F.col("extractedCampaignId").alias("campaignID"),
        F.col("creativeId").alias("creativeID"),
        F.col("seatId"),
    )


@built_once
def _response_features() -> tuple[Column, ...]:
    """Derive the last six flat bid columns from the fields of a response."""
    return _build_response_features(F.col)


def _build_response_features(get_field: Callable[[str], Column]) -> tuple[Column, ...]:
    return (
        fill_blank(get_field("campaignID")).alias("actualCampaignId"),
        fill_blank(get_field("creativeID")).alias("actualCreativeId"),
        fill_blank(get_field("seatId")).alias("actualSeatId"),
        get_field("networkId").alias(NETWORK),
        get_field("price").alias(PRICE),
        response_status_code(get_field("responseStatus")).alias(STATUS),
    )
