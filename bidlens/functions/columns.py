"""Helpers for expressions that span many columns.

Every `Column` operation costs several calls into the JVM, which adds up to seconds over dozens of
columns. Wide expressions are therefore written as SQL strings, or built once and cached.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce, wraps
from operator import and_
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

T = TypeVar("T")


def built_once(builder: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by ``builder`` for the lifetime of the SparkContext."""
    cached_builder = lru_cache(maxsize=1)(lambda _: builder())

    @wraps(builder)
    def wrapper() -> T:
        return cached_builder(SparkContext.getOrCreate())

    return wrapper


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def fractional_columns(schema: StructType) -> set[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinity."""
    return {f.name for f in schema if isinstance(f.dataType, (DoubleType, FloatType))}


def unpivot_features(
    columns: Sequence[str], value_column: str = "label", data_type: str = "string"
) -> Column:
    """Unpivot ``columns`` into rows of ``feature`` (the name) and a value cast to ``data_type``."""
    pairs = ", ".join(
        f"{text_literal(c)}, CAST({quoted(c)} AS {data_type})" for c in columns
    )
    return F.expr(
        f"stack({len(columns)}, {pairs}) AS (feature, {quoted(value_column)})"
    )
