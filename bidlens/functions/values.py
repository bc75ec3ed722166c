"""Expressions for cleaning and encoding values. None raise on malformed data in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.codes import BLANK_LABEL

_DECIMAL_TEXT = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"


def lenient_int(text: Column) -> Column:
    """Parse a decimal string as an int, truncating toward zero; null if invalid or on overflow."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.substring_index(text, ".", 1)).try_cast(
        "int"
    )


def label_index(value: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``labels``, or null if it isn't found."""
    index_expr = F.when(value == labels[0], 0)
    for code, label in enumerate(labels[1:], start=1):
        index_expr = index_expr.when(value == label, code)
    return index_expr


def enum_code(value: Column, labels: Sequence[str]) -> Column:
    """Like `label_index`, but encode null and unknown values as ``len(labels)``."""
    return label_index(value, labels).otherwise(len(labels))


def binary_flag(value: Column, expected: str) -> Column:
    """Check whether ``value`` equals ``expected``, returning false for null."""
    return value.eqNullSafe(expected)


def fill_blank(text: Column, fill_value: str = BLANK_LABEL) -> Column:
    """Replace null or empty strings with ``fill_value``. Whitespace is not trimmed."""
    return F.when(text != "", text).otherwise(fill_value)


def first_element(items: Column) -> Column:
    """Return the first element of an array, or null if the array is empty or null."""
    return F.get(items, 0)


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def sum_or_zero(number: Column) -> Column:
    """Sum a double column, returning 0 instead of null for a group with no values."""
    return F.coalesce(F.sum(number), F.lit(0.0))
