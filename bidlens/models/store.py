"""Parquet model store that publishes models atomically, together with their feature encoding.

An export is a directory with four tables:

* ``saved_models``: a model's target, publication time and scaling parameters
* ``model_features``: each categorical feature's first-layer weights for null and unknown values
* ``model_labels``: the first-layer weights of each known label
* ``model_units``: each unit's bias and its weights for the numeric inputs or the previous layer

A store is a directory that is itself an export, contains exports under ``runDate=.../model=...``,
or both. A partitioned export is immutable and becomes visible once it has a commit marker. The
marker is written last, so an interrupted job leaves all published models usable. Models published
together share the last model's marker, whose file name lists the other model ids.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bidlens.concurrency import run_concurrently
from bidlens.models.inputs import ModelInputs
from bidlens.models.labels import (
    as_lists,
    as_matrix,
    get_large_labels,
    split_labels,
    with_large_labels,
)
from bidlens.models.network import Architecture, Network
from bidlens.models.scoring import PRICE_TARGET, STATUS_TARGET, Model
from bidlens.operators.encoding import labels_by_feature
from bidlens.operators.joins import BROADCAST_BYTES
from bidlens.operators.profiling import Scaling
from bidlens.schema import DOUBLE, FLOOR, INT, LONG, TEXT, TIMESTAMP, struct_of
from bidlens.sources.files import read_parquet, small_table, write_parquet
from bidlens.sources.filesystem import exists, glob, touch
from bidlens.sources.tables import table_path

_WEIGHTS_TYPE = ArrayType(DOUBLE)

# A null ``activation`` defaults to ReLU, and null ``numericInputs`` to the floor price alone.
TABLE_SCHEMAS = {
    "saved_models": struct_of(
        modelId=LONG,
        target=TEXT,
        publishedAt=TIMESTAMP,
        floorMean=DOUBLE,
        floorStd=DOUBLE,
        activation=TEXT,
        numericInputs=ArrayType(struct_of(feature=TEXT, mean=DOUBLE, std=DOUBLE)),
    ),
    "model_features": struct_of(modelId=LONG, feature=TEXT, otherWeights=_WEIGHTS_TYPE),
    "model_labels": struct_of(
        modelId=LONG, feature=TEXT, label=TEXT, weights=_WEIGHTS_TYPE
    ),
    "model_units": struct_of(
        modelId=LONG, layer=INT, unit=INT, bias=DOUBLE, weights=_WEIGHTS_TYPE
    ),
}

_PUBLISHED = "_PUBLISHED"
_IDS_PER_DATE = 10_000
_LABELS_PER_BATCH = 4_096

Reports = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ModelVersion:
    """Metadata and export directory of a published model, without its weights."""

    model_id: int
    target: str
    published_at: datetime
    activation: str
    scaling: Mapping[str, Scaling] = field(hash=False)
    folder: str


class Release(NamedTuple):
    """A price model and a status model that are served together."""

    price: ModelVersion
    status: ModelVersion

    @property
    def published_at(self) -> datetime:
        """The earliest time at which both models are available."""
        return max(version.published_at for version in self)


@dataclass(frozen=True)
class ModelStore:
    """Versioned models under a root directory. Supports one writer per run date at a time."""

    spark: SparkSession
    root: str

    def versions(self, *targets: str) -> list[ModelVersion]:
        """List the versions of the given targets, ordered by publication time and then by id."""
        dirs_by_id = {}
        for marker in glob(self.spark, self.root, f"runDate=*/model=*/{_PUBLISHED}*"):
            date_dir, model_dir, marker_name = marker.split("/")
            for model_id in (model_dir.partition("=")[2], *marker_name.split("-")[1:]):
                dirs_by_id[int(model_id)] = f"{self.root}/{date_dir}/model={model_id}"
        export_dirs = list(dirs_by_id.values())
        if exists(self.spark, table_path(self.root, "saved_models")):
            export_dirs.append(self.root)
        if not export_dirs:
            return []
        reader = self.spark.read.schema(TABLE_SCHEMAS["saved_models"])
        headers = reader.parquet(
            *(table_path(folder, "saved_models") for folder in export_dirs)
        )
        rows = headers.filter(F.col("target").isin(*targets)).toArrow().to_pylist()
        versions = [
            _version_from_header(row, dirs_by_id.get(row["modelId"], self.root))
            for row in rows
        ]
        return sorted(
            versions, key=lambda version: (version.published_at, version.model_id)
        )

    def latest(self, target: str, as_of: date = date.max) -> ModelVersion:
        """Return a target's latest version published on or before the UTC date ``as_of``."""
        return self._last(self.versions(target), target, as_of)

    def latest_release(self, as_of: date = date.max) -> Release:
        """Return the `latest` version of both targets from a single listing of the store."""
        versions = self.versions(PRICE_TARGET, STATUS_TARGET)
        return Release(
            *(self._last(versions, t, as_of) for t in (PRICE_TARGET, STATUS_TARGET))
        )

    def daily_releases(self) -> list[Release]:
        """Return the latest release of each UTC day with both targets published, oldest first."""
        latest_by_day: dict[date, dict[str, ModelVersion]] = {}
        for version in self.versions(PRICE_TARGET, STATUS_TARGET):
            latest_by_day.setdefault(version.published_at.date(), {})[
                version.target
            ] = version
        complete_pairs = (
            models for models in latest_by_day.values() if len(models) == 2
        )
        return [
            Release(models[PRICE_TARGET], models[STATUS_TARGET])
            for models in complete_pairs
        ]

    def current(self, target: str, as_of: date = date.max) -> Model:
        """Load the `latest` version of a target."""
        return self.load(self.latest(target, as_of))

    def load(
        self, version: ModelVersion, broadcast_bytes: int = BROADCAST_BYTES
    ) -> Model:
        """Load a model. Labels of features that exceed ``broadcast_bytes`` stay distributed."""
        features, labels, units = (
            self._table(version, name)
            for name in ("model_features", "model_labels", "model_units")
        )
        small, large = split_labels(labels, broadcast_bytes)
        features, units = run_concurrently(
            self.spark, DataFrame.toArrow, [features, units]
        )
        model = Model(
            version.target, *_model_from_weight_tables(version, features, small, units)
        )
        return with_large_labels(model, labels, large)

    def publish(
        self, model: Model, run_date: date, reports: Reports | None = None
    ) -> ModelVersion:
        """Publish a single model. See `publish_together`."""
        return self.publish_together([(model, reports or {})], run_date)[0]

    def publish_together(
        self, models: Sequence[tuple[Model, Reports]], run_date: date
    ) -> list[ModelVersion]:
        """Atomically publish models and their reports as new versions.

        They supersede earlier versions of ``run_date``, but not those of later dates. Today's
        models take effect at the current time, so requests that were already served still map to
        the same model. Models for any other date take effect at the start of that date.
        """
        date_dir = f"{self.root}/runDate={run_date}"
        used_ids = [
            int(name.partition("=")[2])
            for name in glob(self.spark, date_dir, "model=*")
        ]
        first_id = max(used_ids, default=int(f"{run_date:%Y%m%d}") * _IDS_PER_DATE) + 1
        exports = {
            n: (f"{date_dir}/model={n}", *m) for n, m in enumerate(models, first_id)
        }
        tables = [
            (df, table_path(folder, name))
            for model_id, (folder, model, reports) in exports.items()
            for name, df in {
                **_export_weight_tables(self.spark, model_id, model),
                **reports,
            }.items()
        ]
        run_concurrently(self.spark, lambda table: write_parquet(*table), tables)

        published_at = self._start_of_force(run_date, is_rerun=bool(used_ids))
        versions = []
        for model_id, (folder, model, _) in exports.items():
            activation = model.network.architecture.activation
            scaling = model.inputs.scaling
            versions.append(
                ModelVersion(
                    model_id, model.target, published_at, activation, scaling, folder
                )
            )
            write_parquet(
                _version_to_header(self.spark, versions[-1]),
                table_path(folder, "saved_models"),
            )
        marker = "-".join(
            [_PUBLISHED, *(str(version.model_id) for version in versions[:-1])]
        )
        touch(self.spark, f"{versions[-1].folder}/{marker}")
        return versions

    def report(self, version: ModelVersion, name: str) -> DataFrame:
        """Read a report that was published with a model."""
        return self.spark.read.parquet(table_path(version.folder, name))

    def _start_of_force(self, run_date: date, is_rerun: bool) -> datetime:
        """Return the effective time: now for today, or midnight UTC for any other date.

        The result is never earlier than the publication time of a model being superseded.
        """
        now = datetime.now(UTC)
        existing_versions = (
            self.versions(PRICE_TARGET, STATUS_TARGET) if is_rerun else []
        )
        timestamps = [now, *(version.published_at for version in existing_versions)]
        midnight = datetime.combine(run_date, time.min, UTC)
        return max((ts for ts in timestamps if ts.date() == run_date), default=midnight)

    def _last(
        self, versions: Sequence[ModelVersion], target: str, as_of: date
    ) -> ModelVersion:
        matches = [
            v for v in versions if v.target == target and v.published_at.date() <= as_of
        ]
        if not matches:
            raise LookupError(f"No {target} model is published under {self.root}")
        return matches[-1]

    def _table(self, version: ModelVersion, name: str) -> DataFrame:
        df = read_parquet(
            self.spark, table_path(version.folder, name), TABLE_SCHEMAS[name]
        )
        return df.filter(f"modelId = {version.model_id}")


def _version_from_header(header: Mapping, folder: str) -> ModelVersion:
    if header["numericInputs"] is None:
        scaling = {FLOOR: Scaling(header["floorMean"], header["floorStd"])}
    else:
        scaling = {
            x["feature"]: Scaling(x["mean"], x["std"]) for x in header["numericInputs"]
        }
    published_at = header["publishedAt"].astimezone(UTC)
    activation = header["activation"] or "relu"
    return ModelVersion(
        header["modelId"], header["target"], published_at, activation, scaling, folder
    )


def _version_to_header(spark: SparkSession, version: ModelVersion) -> DataFrame:
    """Build a version's ``saved_models`` row. Inverse of `_version_from_header`."""
    floor_scaling = version.scaling.get(FLOOR, Scaling(0.0, 0.0))
    numeric_inputs = [(name, *scaling) for name, scaling in version.scaling.items()]
    metadata = version.model_id, version.target, version.published_at
    row = *metadata, *floor_scaling, version.activation, numeric_inputs
    return small_table(spark, [row], TABLE_SCHEMAS["saved_models"])


def _export_weight_tables(
    spark: SparkSession, key: int, model: Model
) -> dict[str, DataFrame]:
    """Build a model's three weight tables. Weights of large features stay on the executors."""
    inputs, network = model.inputs, model.network
    rows = {
        "model_features": [
            (key, feature, network.slot_weights[slots[-1]].astype(float))
            for feature, slots in inputs.slot_ranges.items()
        ],
        "model_units": [
            (
                key,
                layer + 1,
                unit,
                float(bias),
                network.weights[layer][:, unit].astype(float),
            )
            for layer, biases in enumerate(network.biases)
            for unit, bias in enumerate(biases)
        ],
    }
    tables = {
        name: small_table(spark, rows[name], TABLE_SCHEMAS[name]) for name in rows
    }
    labels = _broadcast_labels(spark, model)
    if (large_labels := get_large_labels(model)) is not None:
        labels = labels.union(large_labels)
    return tables | {
        "model_labels": labels.select(F.lit(key).cast(LONG).alias("modelId"), "*")
    }


def _broadcast_labels(spark: SparkSession, model: Model) -> DataFrame:
    """Broadcast a model's slots and build ``feature``, ``label``, ``weights`` rows in a task.

    A local relation would embed the rows in the query plan, at many times their packed size.
    """
    broadcast_slots = spark.sparkContext.broadcast(
        (model.inputs, model.network.slot_weights)
    )

    def generate_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs, slot_weights = broadcast_slots.value
        for feature, slots in inputs.slot_ranges.items():
            for start in range(0, len(slots) - 1, _LABELS_PER_BATCH):
                labels = (
                    inputs.labels[feature]
                    .slice(start, _LABELS_PER_BATCH)
                    .cast(pa.string())
                )
                weights = as_lists(slot_weights[slots[start] :][: len(labels)])
                columns = [pa.repeat(feature, len(labels)), labels, weights]
                yield pa.record_batch(columns, ["feature", "label", "weights"])

    schema = struct_of(feature=TEXT, label=TEXT, weights=_WEIGHTS_TYPE)
    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, schema)


def _model_from_weight_tables(
    version: ModelVersion, features: pa.Table, labels: pa.Table, units: pa.Table
) -> tuple[ModelInputs, Network]:
    """Rebuild a model's inputs and network. Inverse of `_export_weight_tables`."""
    features = features.sort_by("feature")
    labels = labels.sort_by([("feature", "ascending"), ("label", "ascending")])
    known_labels = labels_by_feature(labels, features["feature"].to_pylist())
    inputs = ModelInputs(known_labels, version.scaling)

    layer_ids = units["layer"].to_numpy()
    layers = [
        units.filter(layer_ids == layer).sort_by("unit")
        for layer in np.unique(layer_ids)
    ]
    layer_sizes = tuple(map(len, layers))
    architecture = Architecture(
        inputs.slots, len(inputs.scaling), layer_sizes, version.activation
    )
    network = Network(architecture, np.zeros(architecture.size))

    is_unknown_slot = np.zeros(inputs.slots, bool)
    is_unknown_slot[[slots[-1] for slots in inputs.slot_ranges.values()]] = True
    network.slot_weights[is_unknown_slot] = as_matrix(
        features["otherWeights"], layer_sizes[0]
    )
    network.slot_weights[~is_unknown_slot] = as_matrix(
        labels["weights"], layer_sizes[0]
    )
    for layer, weights, biases in zip(
        layers, network.weights, network.biases, strict=True
    ):
        weights[:] = as_matrix(layer["weights"], len(weights)).T
        biases[:] = layer["bias"].to_numpy()
    return inputs, network
