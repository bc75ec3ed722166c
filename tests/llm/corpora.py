"""Test corpus builders. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.sources.files import small_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_id",
    "_tag",
    "_row",
    "kept",
    "count",
    "size",
    "copy",
    "spans",
    "words",
    "a.b",
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "two words",
        "\n\n.\n",
        "a\0b c\x1cd e\x85f g\xa0h",
    ),
    *("\U0001f600 ÉCOLE Straße İ \u212a " * 9, "x" * 5000, "ab " * 700),
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns to test name collisions."""
    df = small_table(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a `table` from (doc_id, text) tuples."""
    return table(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a `table` from (page_id, url, html) tuples."""
    return table(spark, rows, "page_id long, url string, html string")


def random_text(seed: int, num_words: int = 60) -> str:
    """Generate a line of random sentences with no word n-gram overlap between seeds."""
    rng = Random(seed)
    words = ("".join(rng.choices("bcdghjklmpqrwyéñ", k=6)) for _ in range(num_words))
    return (
        " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words)).rstrip(".")
        + "."
    )


def edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and very long text, null ids, a reused id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, random_text(9100, 60_000)),
        *((None, random_text(seed)) for seed in (9101, 9102)),
        *((9103, random_text(seed, 80)) for seed in (9103, 9104, 9104)),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table in ``data_dir`` as tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_runs_in_jvm(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` contains no Python operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Pandas"))
