"""Deterministic sampling, splitting and shuffling, based on seeded hashes of column values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.hashing import seeded_hash, deterministic_uniform
from bidlens.operators.ordering import number_rows_by_hash

SEED = 18
TEST_FRACTION = 0.3
VALIDATION_FRACTION = 0.2
NUM_SHARDS = 100

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

AUCTION_KEY = ("sessionId",)


def is_sampled(key: Sequence[str], fraction: float, seed: int, purpose: str) -> Column:
    """Return true for a random ``fraction`` of keys. Smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The {purpose} share must lie between 0 and 1, not {fraction}"
        )
    return deterministic_uniform(key, seed, purpose) < fraction


def in_traffic_sample(fraction: float, seed: int = SEED) -> Column:
    """Return whether a row's auction is in the sample."""
    return is_sampled(AUCTION_KEY, fraction, seed, "traffic")


def sample_traffic(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample a ``fraction`` of the auctions, keeping all rows of each sampled auction."""
    return df if fraction == 1 else df.filter(in_traffic_sample(fraction, seed))


def train_test_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a ``split`` column. Rows with the same ``key`` (default: all columns) share a split."""
    is_test = is_sampled(key or df.columns, test_fraction, seed, TEST)
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def validation_holdout(
    df: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Move a ``fraction`` of the train split to validation, keeping each key's rows together."""
    is_holdout = in_split(TRAIN) & is_sampled(
        key or df.columns, fraction, seed, VALIDATION
    )
    return df.withColumn(
        "split", F.when(is_holdout, VALIDATION).otherwise(F.col("split"))
    )


def auction_split(bids: DataFrame, seed: int = SEED) -> DataFrame:
    """Split bids 56:14:30 into train, validation and test, with no auction spanning splits."""
    split_df = train_test_split(bids, seed=seed, key=AUCTION_KEY)
    return validation_holdout(split_df, seed=seed, key=AUCTION_KEY)


def in_split(*splits: str) -> Column:
    """Return whether a row belongs to one of the named splits."""
    return F.col("split").isin(*splits)


def repartition_randomly(
    df: DataFrame, seed: int = SEED, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition distinct rows evenly, in pseudorandom order within each partition."""
    hashed_df = df.withColumn("_order", seeded_hash(df.columns, seed, "order"))
    partitioned_df = (
        hashed_df.repartition(num_partitions, "_order")
        if num_partitions
        else hashed_df.repartition("_order")
    )
    return partitioned_df.sortWithinPartitions("_order").drop("_order")


def shuffle_rows(
    df: DataFrame, num_shards: int = NUM_SHARDS, seed: int = SEED
) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``position`` within it.

    Expects the rows of ``df`` to be distinct.
    """
    # 64-bit hash collisions are likely with billions of rows, so a second hash breaks ties.
    sort_keys = {
        name: seeded_hash(df.columns, seed, name) for name in ("_order", "_tie")
    }
    sharded_df = df.withColumns(sort_keys).withColumn(
        "shard", F.pmod("_order", F.lit(num_shards)).cast("int")
    )
    numbered_df = number_rows_by_hash(
        sharded_df, "shard", list(sort_keys), "position", groups=num_shards
    )
    return numbered_df.select("shard", "position", *df.columns)


def head_batch(df: DataFrame, batch_size: int = 10, seed: int = SEED) -> DataFrame:
    """Return the first ``batch_size`` rows in pseudorandom order, as a sample batch."""
    return df.orderBy(seeded_hash(df.columns, seed, "order")).limit(batch_size)


def rebalance(df: DataFrame, num_partitions: int = NUM_SHARDS) -> DataFrame:
    """Repartition round-robin, so partitions are balanced even with many duplicate rows."""
    return df.repartition(num_partitions)


def is_underpartitioned(scan_df: DataFrame) -> bool:
    """Return whether a scan would use under half the cores. Only small scans have so few splits."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.select().rdd.getNumPartitions() < num_cores / 2


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan if it would otherwise leave most cores idle."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return rebalance(scan_df, num_cores) if is_underpartitioned(scan_df) else scan_df
