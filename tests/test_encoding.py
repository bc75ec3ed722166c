"""Tests for vocabularies and encoding: MLlib parity and both sides of the broadcast threshold."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from bidlens.operators import encoding
from bidlens.operators.vocabulary import Vocabulary, capped_vocabulary
from bidlens.schema import DOUBLE, INT, TEXT, struct_of
from bidlens.sources.files import small_table
from tests.comparison import assert_same_rows

SCHEMA = struct_of(price=DOUBLE, city=TEXT, age=INT, empty=TEXT)
FEATURES = ["city", "age", "empty"]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1.0, "b", 9),
        (2.0, "b", 10),
        (3.0, "a", 2),
        (4.0, "c", 2),
        (5.0, None, None),
    ]
    return small_table(spark, [(*row, None) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def live(spark):
    rows = [
        (0.0, "b", 2),
        (1.0, "a", 10),
        (2.0, "c", 9),
        (3.0, None, None),
        (4.0, "zz", 77),
    ]
    return small_table(spark, [(*row, "new") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary(training):
    return Vocabulary.fit(training, FEATURES)


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 70, -1], ids=["broadcast", "mixed", "joined"]
)
def test_null_and_unseen_values_map_to_oov_index(live, vocabulary, broadcast_bytes):
    indexed_df = encoding.index_categories(live, vocabulary, FEATURES, broadcast_bytes)
    expected = [
        (0.0, 0, 0, 0),
        (1.0, 1, 1, 0),
        (2.0, 2, 2, 0),
        (3.0, 3, 3, 0),
        (4.0, 3, 3, 0),
    ]
    assert_same_rows(indexed_df.drop(*FEATURES), expected)
    assert [dtype for _, dtype in indexed_df.dtypes[-3:]] == ["int"] * 3


def test_encoded_vectors_match_mllib(training, live, vocabulary):
    features = ["city", "age"]
    index_cols = ["cityI", "ageI"]
    vector_cols = ["city_oneHotEncoded", "age_oneHotEncoded"]
    stages = [
        StringIndexer(inputCols=features, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(
            inputCols=index_cols, outputCols=vector_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=["price", *vector_cols], outputCol="features"),
    ]
    expected_df = Pipeline(stages=stages).fit(training).transform(live).orderBy("price")

    encoded_df = encoding.encode_bids(live, vocabulary, features).orderBy("price")
    assert (
        encoded_df.collect()
        == expected_df.select("price", "empty", *vector_cols).collect()
    )
    assembled_df = encoding.assemble_features(
        live, vocabulary, ["price"], features
    ).orderBy("price")
    assert (
        assembled_df.select("features").collect()
        == expected_df.select("features").collect()
    )


def test_capped_vocabulary_has_oov_row_per_feature(training):
    label_rows = [("city", 0, "b", 2, 0), ("city", 1, "a", 1, 0)]
    label_rows += [("age", 0, "2", 2, 0), ("age", 1, "10", 1, 0)]
    oov_rows = [
        ("city", 2, None, 2, 1),
        ("age", 2, None, 2, 1),
        ("empty", 0, None, 5, 0),
    ]
    assert_same_rows(capped_vocabulary(training, 2, FEATURES), label_rows + oov_rows)


def test_cap_above_cardinality_maps_only_nulls_to_oov(training):
    label_rows = [
        ("city", 0, "b", 2, 0),
        ("city", 1, "a", 1, 0),
        ("city", 2, "c", 1, 0),
    ]
    assert_same_rows(
        capped_vocabulary(training, 10**6, ["city"]),
        [*label_rows, ("city", 3, None, 1, 0)],
    )


def test_vector_names_keep_the_prefix_only_for_response_features():
    names = map(encoding.vector_name, ["actualDeviceIDType", "ageInt", "actualSeatId"])
    stems = [name.removesuffix("_oneHotEncoded") for name in names]
    assert stems == ["deviceIDType", "ageInt", "actualSeatId"]


def test_large_vocabulary_is_joined_instead_of_broadcast_to_python_workers(
    spark, capsys
):
    label_expr = "md5(string(id)) AS label"
    entries_df = spark.range(100_000).selectExpr(
        "'device' AS feature", label_expr, "1L AS frequency", "int(id) AS labelIndex"
    )
    df = spark.range(99_998, 100_002).selectExpr("id", "md5(string(id)) AS device")
    expected = [
        (99_998, 99_998),
        (99_999, 99_999),
        (100_000, 100_000),
        (100_001, 100_000),
    ]
    indexed_df = encoding.index_categories(df, Vocabulary(entries_df), ["device"])
    encoded_df = encoding.encode_bids(df, Vocabulary(entries_df), ["device"])
    for result_df in (indexed_df, encoding.one_hot_positions(encoded_df, ["device"])):
        result_df.explain()
        assert "ShuffledHashJoin" in capsys.readouterr().out
        assert_same_rows(result_df.select("id", "deviceI"), expected)
