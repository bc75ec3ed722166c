"""Indexing, one-hot encoding and vector assembly with vocabularies of any size.

The results match MLlib's ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler`` with invalid
values kept. Those stages hold every label in one process and in the schema metadata, which makes
them unsuitable for high-cardinality columns such as the device id.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from bidlens.functions.columns import quoted
from bidlens.functions.vectors import VECTOR, sparse_vectors
from bidlens.operators.joins import (
    select_features_within_budget,
    join_by_combination,
    join_large_dictionaries,
)
from bidlens.operators.vocabulary import Vocabulary, label_counts
from bidlens.schema import CATEGORY_COLUMNS, INT, LONG, SCALAR_FEATURES, TEXT, struct_of
from bidlens.sources.files import small_table

LAYOUT_SCHEMA = struct_of(
    feature=TEXT, featureOrder=INT, labels=LONG, width=LONG, firstPosition=LONG
)

# Maximum total size of the dictionaries used for lookups in Python. Every worker holds a copy,
# and Arrow rehashes them for each batch, so they shouldn't be much larger than a batch.
LOOKUP_BYTES = 4 * 2**20

_RESPONSE_CATEGORIES = CATEGORY_COLUMNS[-4:]


def index_name(feature: str) -> str:
    """Return the name of a feature's index column."""
    return f"{feature}I"


def vector_name(feature: str) -> str:
    """Return a feature's one-hot column name, stripping ``actual`` from request features."""
    stem = (
        feature if feature in _RESPONSE_CATEGORIES else feature.removeprefix("actual")
    )
    return f"{stem[0].lower()}{stem[1:]}_oneHotEncoded"


def label_positions(values: pa.Array, labels: pa.Array) -> pa.Array:
    """Return each value's index in the string ``labels``, or ``len(labels)`` if null or unknown."""
    return pc.index_in(values.cast(labels.type), value_set=labels).fill_null(
        len(labels)
    )


def labels_by_feature(
    entries: pa.Table, features: Sequence[str]
) -> dict[str, pa.Array]:
    """Split the ``label`` column of an Arrow table by ``feature``, preserving row order."""
    return {
        name: entries["label"]
        .filter(pc.equal(entries["feature"], name))
        .combine_chunks()
        for name in features
    }


def index_categories(
    df: DataFrame,
    vocabulary: Vocabulary,
    features: Sequence[str] = CATEGORY_COLUMNS,
    broadcast_bytes: int = LOOKUP_BYTES,
) -> DataFrame:
    """Add an index column per feature. With K labels, null and unknown values both map to K.

    Dictionaries are broadcast, smallest first, as long as they fit within ``broadcast_bytes``. The
    rest are joined, so no vocabulary is ever truncated.
    """
    labels = _collect_small_dictionaries(vocabulary, features, broadcast_bytes)
    # Join last, so that the shuffle carries only indexes when the caller doesn't need the labels.
    indexed = _index_with_udf(df, labels) if labels else df
    indexed = _index_by_join(
        indexed, vocabulary, [c for c in features if c not in labels]
    )
    return indexed.select(*df.columns, *map(index_name, features))


def one_hot(
    indexed: DataFrame,
    vocabulary: Vocabulary,
    features: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add a sparse one-hot vector per indexed feature, of size K + 1 for K labels."""
    return _one_hot_with_udf(indexed, vocabulary, features, labels={})


def drop_intermediates(
    encoded: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Drop the categorical columns and their index columns."""
    return encoded.drop(*features, *map(index_name, features))


def encode_bids(
    bids: DataFrame, vocabulary: Vocabulary, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Replace the categorical columns with one-hot vectors in a single Arrow UDF pass."""
    labels = _collect_small_dictionaries(vocabulary, features, LOOKUP_BYTES)
    indexed = _index_by_join(bids, vocabulary, [c for c in features if c not in labels])
    return drop_intermediates(
        _one_hot_with_udf(indexed, vocabulary, features, labels), features
    )


def one_hot_positions(
    encoded: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Replace each one-hot vector with its active index, and add the vectors' total ``width``."""
    vector_cols = [vector_name(name) for name in features]
    return encoded.withColumns(
        {name: F.unwrap_udt(name) for name in vector_cols}
    ).selectExpr(
        *(quoted(name) for name in encoded.columns if name not in vector_cols),
        *(
            f"{quoted(vector_name(c))}.indices[0] AS {quoted(index_name(c))}"
            for c in features
        ),
        " + ".join(f"{quoted(name)}.size" for name in vector_cols) + " AS width",
    )


def feature_layout(
    bids: DataFrame,
    scalars: Sequence[str] = SCALAR_FEATURES,
    features: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Return each feature's offset and width in the vectors built by `assemble_features`.

    Duplicate input rows don't affect the result.
    """
    cardinalities = dict(
        label_counts(bids, features).groupBy("feature").count().collect()
    )
    layout, offset = [], 0
    for order, name in enumerate([*scalars, *features]):
        num_labels = None if name in scalars else cardinalities.get(name, 0)
        width = (num_labels or 0) + 1
        layout.append((name, order, num_labels, width, offset))
        offset += width
    return small_table(bids.sparkSession, layout, LAYOUT_SCHEMA)


def assemble_features(
    bids: DataFrame,
    vocabulary: Vocabulary,
    scalars: Sequence[str] = SCALAR_FEATURES,
    features: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add a sparse ``features`` vector of the scalars followed by the one-hot categories."""
    widths = [1] * len(scalars) + [vocabulary.size(name) + 1 for name in features]
    *offsets, size = np.cumsum([0, *widths])
    is_scalar = np.arange(len(widths)) < len(scalars)

    @F.arrow_udf(struct_of(vector=VECTOR))
    def assemble_vectors(inputs: pa.Array) -> pa.Array:
        columns = [
            c.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for c in inputs.flatten()
        ]
        input_matrix = np.column_stack(columns)
        positions = np.where(is_scalar, 0, input_matrix).astype(np.int64) + offsets
        vectors = sparse_vectors(
            size, positions, np.where(is_scalar, input_matrix, 1.0)
        )
        return pa.StructArray.from_arrays([vectors], ["vector"])

    vector = assemble_vectors(F.struct(*scalars, *map(index_name, features)))["vector"]
    indexed = index_categories(bids, vocabulary, features)
    return indexed.select(*bids.columns, vector.alias("features"))


def _collect_small_dictionaries(
    vocabulary: Vocabulary, features: Sequence[str], broadcast_bytes: int
) -> dict[str, pa.Array]:
    """Collect the labels of the features that are small enough to broadcast, in index order."""
    sizes = {name: vocabulary.size_in_bytes(name) for name in features}
    small_features = select_features_within_budget(sizes, broadcast_bytes)
    entries = vocabulary.entries.filter(F.col("feature").isin(small_features)).toArrow()
    return labels_by_feature(entries.sort_by("labelIndex"), small_features)


def _index_by_join(
    df: DataFrame, vocabulary: Vocabulary, features: Sequence[str]
) -> DataFrame:
    """Add index columns for any number of large features, shuffling the rows at most once."""
    if not features:
        return df
    entries = vocabulary.entries.withColumnRenamed("labelIndex", "value")
    lookups = {name: entries.filter(F.col("feature") == name) for name in features}
    join_fn = join_by_combination if len(lookups) > 1 else join_large_dictionaries
    return join_fn(df, lookups, "I").fillna(
        {index_name(c): vocabulary.size(c) for c in features}
    )


def _one_hot_with_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    features: Sequence[str],
    labels: Mapping[str, pa.Array],
) -> DataFrame:
    """Add one-hot vectors. The UDF indexes features in ``labels``; the rest must be pre-indexed."""
    widths = [vocabulary.size(name) + 1 for name in features]
    output_cols = [vector_name(name) for name in features]
    broadcast_labels = df.sparkSession.sparkContext.broadcast(
        [labels.get(name) for name in features]
    )

    @F.arrow_udf(struct_of(**dict.fromkeys(output_cols, VECTOR)))
    def one_hot_vectors(inputs: pa.Array) -> pa.Array:
        ones, vectors = np.ones((len(inputs), 1)), []
        for width, values, lookup in zip(
            widths, inputs.flatten(), broadcast_labels.value, strict=True
        ):
            indexes = values if lookup is None else label_positions(values, lookup)
            vectors.append(sparse_vectors(width, indexes.to_numpy()[:, None], ones))
        return pa.StructArray.from_arrays(vectors, output_cols)

    input_cols = [name if name in labels else index_name(name) for name in features]
    return _with_udf_fields(df, one_hot_vectors, input_cols)


def _index_with_udf(df: DataFrame, labels: Mapping[str, pa.Array]) -> DataFrame:
    """Index multiple columns in one vectorised pass, which is faster than one join per column."""
    broadcast_labels = df.sparkSession.sparkContext.broadcast(list(labels.values()))
    output_cols = [index_name(name) for name in labels]

    @F.arrow_udf(struct_of(**dict.fromkeys(output_cols, INT)))
    def label_indexes(values: pa.Array) -> pa.Array:
        indexes = list(map(label_positions, values.flatten(), broadcast_labels.value))
        return pa.StructArray.from_arrays(indexes, output_cols)

    return _with_udf_fields(df, label_indexes, list(labels))


def _with_udf_fields(
    df: DataFrame, udf: UserDefinedFunction, input_cols: Sequence[str]
) -> DataFrame:
    """Apply ``udf`` to a struct of ``input_cols`` and add the result's fields as columns."""
    # Unless marked nondeterministic, the call is copied per field, costing seconds of planning.
    result = udf.asNondeterministic()(F.struct(*input_cols))
    return df.withColumn("_result", result).select("*", "_result.*").drop("_result")
