"""Tests for scalar column functions against hand-computed values."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bidlens.codes import INVENTORY_TYPES
from bidlens.functions import times, values
from bidlens.functions.columns import unpivot_features
from bidlens.functions.hashing import seeded_hash
from bidlens.functions.statuses import response_status_code
from bidlens.schema import DOUBLE, LONG, TEXT, struct_of
from bidlens.sources.files import small_table
from tests.comparison import collect_rows


def apply_column_function(spark, function, inputs, data_type=TEXT):
    df = small_table(spark, zip(inputs), struct_of(value=data_type))
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def test_lenient_int_truncates_decimal_strings(spark):
    cases = {
        "25": 25,
        " 25 ": 25,
        "25.7": 25,
        "-3.9": -3,
        "+31": 31,
        "29.": 29,
        "007": 7,
    }
    assert apply_column_function(spark, values.lenient_int, cases) == list(
        cases.values()
    )


def test_lenient_int_returns_null_for_malformed_input_and_overflow(spark):
    invalid_inputs = [
        None,
        "",
        "abc",
        "1e2",
        "18-24",
        ".5",
        "\t4",
        "4\n",
        "٤",
        "2147483648",
    ]
    assert apply_column_function(spark, values.lenient_int, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_enum_code_maps_unknown_labels_to_fallback_code(spark):
    labels = ["Video", "None", "video", "", None]
    codes = apply_column_function(
        spark, lambda value: values.enum_code(value, INVENTORY_TYPES), labels
    )
    assert codes == [0, 3, 4, 4, 4]


def test_unknown_statuses_map_to_null(spark):
    statuses = [
        "Won",
        "NoBid",
        "InvalidResponse",
        "won",
        "BidNetworkOutOptimizationFilter",
        None,
    ]
    assert apply_column_function(spark, response_status_code, statuses) == [
        0,
        9,
        11,
        None,
        None,
        None,
    ]


def test_binary_flag_is_never_null(spark):
    flags = apply_column_function(
        spark, lambda value: values.binary_flag(value, "M"), ["M", "m", None]
    )
    assert flags == [True, False, False]


def test_fill_blank_does_not_trim(spark):
    filled = apply_column_function(
        spark, values.fill_blank, [None, "", " ", "None", "a"]
    )
    assert filled == ["None", "None", " ", "None", "a"]


def test_first_element_handles_empty_arrays(spark):
    arrays = [None, [], [None, "News"], ["Games", "Puzzle"]]
    assert apply_column_function(
        spark, values.first_element, arrays, ArrayType(TEXT)
    ) == [None] * 3 + ["Games"]


def test_finite_or_null_keeps_zero_and_negative_numbers(spark):
    numbers = [0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert (
        apply_column_function(spark, values.finite_or_null, numbers, DOUBLE)
        == [0.0, -1.0] + [None] * 4
    )


def test_time_features_use_utc(spark):
    step = (times.LATEST_MS - times.EARLIEST_MS) // 997
    timestamps_ms = [-1, 0, 1_704_067_199_999, 1_709_164_800_000, times.LATEST_MS]
    timestamps_ms += range(times.EARLIEST_MS, times.LATEST_MS, step)

    def expected_row(millis):
        dt = datetime(1970, 1, 1) + timedelta(milliseconds=millis)
        return (
            dt,
            dt.date(),
            dt.month,
            dt.day,
            dt.hour,
            dt.minute,
            dt.isoweekday() % 7 + 1,
        )

    millis = F.col("millis")
    result_df = small_table(spark, zip(timestamps_ms), struct_of(millis=LONG)).select(
        times.event_time(millis),
        times.event_day(millis),
        *times.calendar_features(millis).values(),
    )
    assert collect_rows(result_df) == list(map(expected_row, timestamps_ms))


def test_out_of_range_timestamps_are_null(spark):
    timestamps_ms = [
        None,
        times.EARLIEST_MS - 1,
        times.LATEST_MS + 1,
        -(2**63),
        2**63 - 1,
    ]
    assert (
        apply_column_function(spark, times.event_time, timestamps_ms, LONG)
        == [None] * 5
    )


def test_seeded_hash_distinguishes_null_positions(spark):
    df = small_table(spark, [(1, None), (None, 1)], struct_of(a=LONG, b=LONG))
    first, second = collect_rows(df.select(seeded_hash(["a", "b"], 1, "test")))
    assert first != second


def test_unpivot_features_handles_special_characters_in_column_names(spark):
    df = spark.range(1).toDF("it's a `name`")
    assert collect_rows(df.select(unpivot_features(df.columns))) == [
        ("it's a `name`", "0")
    ]
