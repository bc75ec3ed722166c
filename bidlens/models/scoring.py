"""Model definition and Arrow-based scoring of batch and streaming DataFrames."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from bidlens.codes import LAST_BID_STATUS
from bidlens.models.inputs import ModelInputs
from bidlens.models.network import Network, softmax
from bidlens.operators.joins import join_by_combination, join_large_dictionaries
from bidlens.schema import (
    DOUBLE,
    FLOOR,
    INT,
    LONG,
    NETWORK,
    PRICE,
    extend_schema,
    struct_of,
)

PRICE_TARGET = "price"
STATUS_TARGET = "status"

_PRICE_FIELDS = {"predictedPrice": DOUBLE}
_STATUS_FIELDS = {"bidProbability": DOUBLE, "likelyStatus": INT}

_BLOCK_ROWS = 256
_OFFERS_PER_BATCH = 8_192


@dataclass(frozen=True)
class Model:
    """A neural network and its feature encoding, small enough to broadcast.

    Weights of high-cardinality features that are too large to broadcast stay in the
    ``large_features`` DataFrames and are joined to the input. Their ``value`` column holds a
    ``label``'s first-layer weights minus those of the feature's out-of-vocabulary slot.
    """

    target: str
    inputs: ModelInputs
    network: Network
    large_features: Mapping[str, DataFrame] = field(default_factory=dict)

    def label_counts(self) -> dict[str, int]:
        """Return the cardinality of each categorical feature, whether broadcast or joined."""
        counts = {name: len(labels) for name, labels in self.inputs.labels.items()}
        return counts | {
            name: labels.count() for name, labels in self.large_features.items()
        }


class _Scorer:
    """Evaluates a broadcast model on executors, always in double precision."""

    def __init__(self, spark: SparkSession, model: Model):
        self.joined = {name: f"{name}_{model.target}" for name in model.large_features}
        self.columns = [*model.inputs.columns, *self.joined.values()]
        payload = (model.inputs, model.network.architecture, model.network.parameters)
        self._shipped = spark.sparkContext.broadcast(cloudpickle.dumps(payload))

    @cached_property
    def _parts(self) -> tuple[ModelInputs, Network]:
        inputs, architecture, parameters = pickle.loads(self._shipped.value)
        return inputs, Network(architecture, parameters.astype(np.float64, copy=False))

    def first_layer(self, batch: pa.RecordBatch) -> np.ndarray:
        inputs, network = self._parts
        preactivations = network.first_layer(*inputs.encode(batch))
        return sum(
            (self.effect(feature, batch) for feature in self.joined), preactivations
        )

    def effect(self, feature: str, batch: pa.RecordBatch) -> np.ndarray:
        """Return a feature's contribution to the first-layer pre-activations, relative to null."""
        inputs, network = self._parts
        effects = np.zeros((len(batch), network.architecture.units[0]))
        if feature in self.joined:
            embeddings = batch[self.joined[feature]]
            is_matched = embeddings.is_valid().to_numpy(zero_copy_only=False)
            effects[is_matched] = (
                embeddings.flatten().to_numpy().reshape(-1, effects.shape[1])
            )
        elif feature in inputs.labels:
            oov_weights = network.slot_weights[inputs.slot_ranges[feature][-1]]
            effects = (
                network.slot_weights[inputs.slots_of(feature, batch[feature])]
                - oov_weights
            )
        elif feature in inputs.scaling:
            weights = network.weights[0][list(inputs.scaling).index(feature)]
            effects = np.outer(inputs.scaled(feature, batch[feature]), weights)
        return effects

    def outputs(self, preactivations: np.ndarray) -> np.ndarray:
        """Compute the outputs in fixed-size blocks so that results do not depend on batching."""
        network = self._parts[1]
        outputs = np.empty((len(preactivations), network.architecture.units[-1]))
        block = np.zeros((_BLOCK_ROWS, preactivations.shape[1]))
        for start in range(0, len(preactivations), _BLOCK_ROWS):
            rows = preactivations[start : start + _BLOCK_ROWS]
            block[: len(rows)] = rows
            outputs[start : start + _BLOCK_ROWS] = network.outputs_from(block)[
                : len(rows)
            ]
        return outputs


def predict_price(
    model: Model, df: DataFrame, output_col: str = "predictedPrice"
) -> DataFrame:
    """Add the predicted price for each row."""
    scored_df = _with_scores(model, df, _price_scores, struct_of(**_PRICE_FIELDS))
    return scored_df.select(
        *df.columns, F.col("_scores.predictedPrice").alias(output_col)
    )


def predict_status(model: Model, df: DataFrame) -> DataFrame:
    """Add the status code ``probabilities``, the bid probability and the most likely status."""

    def compute_scores(outputs: np.ndarray) -> dict:
        offsets = pa.array(np.arange(len(outputs) + 1) * outputs.shape[1], pa.int32())
        probabilities = pa.ListArray.from_arrays(offsets, softmax(outputs).ravel())
        return {"probabilities": probabilities, **_status_scores(outputs)}

    schema = struct_of(probabilities=ArrayType(DOUBLE), **_STATUS_FIELDS)
    return _with_scores(model, df, compute_scores, schema).select(
        *df.columns, "_scores.*"
    )


def predict_offers(
    requests: DataFrame,
    passthrough_cols: Sequence[str],
    networks: Sequence[int],
    models: Sequence[Model],
    floors: Sequence[float] = (),
) -> DataFrame:
    """Return each request's ``passthrough_cols`` and an array of predicted ``offers``.

    An offer holds the models' scores for one ``networkId``. With ``floors``, there is one offer
    per network and ``floor``, overriding the request's floor. Each request is encoded only once,
    since its offers differ only in the first-layer contributions of network and floor. Generating
    the offers requires no shuffle.
    """
    if any(NETWORK in model.large_features for model in models):
        raise ValueError(
            "The model knows too many networks to offer a request to each of them"
        )
    variants = {NETWORK: np.tile(np.array(networks, np.int64), len(floors) or 1)}
    aliases = {NETWORK: "networkId", FLOOR: "floor"}
    fields = {"networkId": LONG}
    if floors:
        variants[FLOOR] = np.repeat(np.array(floors, np.float64), len(networks))
        fields["floor"] = DOUBLE
    offers_per_request = len(variants[NETWORK])

    prepared_df, scorers = requests, []
    for model in models:
        is_price = model.target == PRICE_TARGET
        prepared_df = _with_large_features(model, prepared_df)
        scorer = _Scorer(requests.sparkSession, model)
        scorers.append((scorer, _price_scores if is_price else _status_scores))
        fields |= _PRICE_FIELDS if is_price else _STATUS_FIELDS
    input_cols = sorted(
        {name for scorer, _ in scorers for name in scorer.columns} - set(variants)
    )

    def generate_offers(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        null_cols = {name: pa.nulls(len(batch)) for name in variants}
        base_batch = pa.record_batch(
            {name: batch[name] for name in input_cols} | null_cols
        )
        baselines = [scorer.first_layer(base_batch) for scorer, _ in scorers]
        variant_batch = pa.record_batch(variants)
        deltas = [
            sum(scorer.effect(name, variant_batch) for name in variants)
            for scorer, _ in scorers
        ]
        chunk_size = max(1, _OFFERS_PER_BATCH // max(1, offers_per_request))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.select(passthrough_cols).slice(start, chunk_size)
            offers = {
                aliases[name]: np.tile(values, len(chunk))
                for name, values in variants.items()
            }
            for (scorer, score_fn), baseline, delta in zip(
                scorers, baselines, deltas, strict=True
            ):
                preactivations = baseline[start : start + chunk_size, None] + delta
                offers |= score_fn(
                    scorer.outputs(preactivations.reshape(-1, baseline.shape[1]))
                )
            offsets = pa.array(
                np.arange(len(chunk) + 1) * offers_per_request, pa.int32()
            )
            yield chunk.append_column(
                "offers", pa.ListArray.from_arrays(offsets, _to_struct_array(offers))
            )

    schema = extend_schema(
        requests.select(*passthrough_cols).schema, offers=ArrayType(struct_of(**fields))
    )
    return prepared_df.select(
        *dict.fromkeys([*passthrough_cols, *input_cols])
    ).mapInArrow(
        lambda batches: (
            offers for batch in batches for offers in generate_offers(batch)
        ),
        schema,
    )


def compute_ablation_errors(model: Model, bids: DataFrame) -> DataFrame:
    """Compute partial sums of squared price errors, before and after nulling each ``feature``.

    Each row is encoded once, then each feature's contribution is subtracted from its first-layer
    pre-activations.
    """
    scorer = _Scorer(bids.sparkSession, model)
    features = model.inputs.columns

    def compute_sse(preactivations: np.ndarray, batch: pa.RecordBatch) -> float:
        return np.square(
            scorer.outputs(preactivations)[:, 0] - batch[PRICE].to_numpy()
        ).sum()

    def compute_partial_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        baseline = scorer.first_layer(batch)
        return pa.record_batch(
            {
                "feature": features,
                "pricedRows": [len(batch)] * len(features),
                "fullSquares": [compute_sse(baseline, batch)] * len(features),
                "knockoutSquares": [
                    compute_sse(baseline - scorer.effect(f, batch), batch)
                    for f in features
                ],
            }
        )

    prepared_df = _with_large_features(model, bids).select(*scorer.columns, PRICE)
    schema = (
        "feature string, pricedRows long, fullSquares double, knockoutSquares double"
    )
    return prepared_df.mapInArrow(
        lambda batches: map(compute_partial_sums, batches), schema
    )


def _price_scores(outputs: np.ndarray) -> dict:
    return {"predictedPrice": outputs[:, 0]}


def _status_scores(outputs: np.ndarray) -> dict:
    probabilities = softmax(outputs)
    return {
        "bidProbability": np.minimum(
            probabilities[:, : LAST_BID_STATUS + 1].sum(axis=1), 1.0
        ),
        "likelyStatus": probabilities.argmax(axis=1).astype(np.int32),
    }


def _to_struct_array(fields: Mapping) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _with_large_features(model: Model, df: DataFrame) -> DataFrame:
    return join_large_dictionaries(df, model.large_features, suffix=f"_{model.target}")


def _with_scores(
    model: Model,
    df: DataFrame,
    score_fn: Callable[[np.ndarray], dict],
    schema: StructType,
) -> DataFrame:
    scorer = _Scorer(df.sparkSession, model)

    @F.arrow_udf(schema)
    def model_scores(features: pa.Array) -> pa.Array:
        preactivations = scorer.first_layer(pa.RecordBatch.from_struct_array(features))
        return _to_struct_array(score_fn(scorer.outputs(preactivations)))

    prepared_df = join_by_combination(
        df, model.large_features, suffix=f"_{model.target}"
    )
    return prepared_df.withColumn("_scores", model_scores(F.struct(*scorer.columns)))
