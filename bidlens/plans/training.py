"""Daily training jobs for the all-feature model on prepared files and for the serving models."""

from collections.abc import Mapping, Sequence
from datetime import date
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from bidlens.models.evaluation import regression_metrics, status_metrics
from bidlens.models.inputs import FeatureSet
from bidlens.models.scoring import (
    PRICE_TARGET,
    STATUS_TARGET,
    Model,
    predict_price,
    predict_status,
)
from bidlens.models.store import ModelStore, ModelVersion
from bidlens.models.training import (
    Trained,
    TrainingSettings,
    fit_model,
    initial_model,
    train_model,
)
from bidlens.operators.bids import (
    auction_bids,
    drop_incomplete,
    filter_priced_bids,
    filter_known_status,
)
from bidlens.operators.encoding import index_name
from bidlens.operators.profiling import (
    describe_features,
    missing_counts,
    remove_outliers,
)
from bidlens.operators.sampling import (
    TEST,
    TRAIN,
    auction_split,
    head_batch,
    in_split,
    sample_traffic,
    validation_holdout,
)
from bidlens.operators.vocabulary import Vocabulary
from bidlens.plans.transformation import PreparedFolders, read_prepared_sets
from bidlens.schema import CATEGORY_COLUMNS, PRICE, SCALAR_FEATURES
from bidlens.sources.event_log import LOOKBACK_DAYS, scan_recent_days
from bidlens.sources.workspace import materialize, stage_scope

# Two hidden layers of 64 ReLU units on pre-bid features; RMSprop, learning rate 0.001, 100 epochs.
PRICE_SETTINGS = TrainingSettings()

# The same architecture, trained on all 41 features of the prepared files.
PREPARED_SETTINGS = TrainingSettings(
    features=FeatureSet(tuple(map(index_name, CATEGORY_COLUMNS)), SCALAR_FEATURES)
)

# Alternative architecture. Without clipping, the first updates at learning rate 0.1 can
# permanently saturate every unit.
SIGMOID_SETTINGS = TrainingSettings(
    hidden=(100, 100),
    activation="sigmoid",
    learning_rate=0.1,
    rate_decay=0.9,
    max_step=0.1,
    keep_best=True,
)

STATUS_SETTINGS = TrainingSettings(epochs=12, learning_rate=0.002, keep_best=True)


def clean_priced_bids(events: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Materialize the priced bids for reuse and return them with outliers removed."""
    return remove_outliers(
        materialize(filter_priced_bids(auction_bids(events, columns, rescan=True)))
    )


def price_predictions(model: Model, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` to ``df`` and rename the price column to ``label``."""
    return predict_price(model, df, "prediction").withColumnRenamed(PRICE, "label")


def publish_trained_model(
    store: ModelStore,
    run_date: date,
    trained: Trained,
    dataset: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
    scored: bool = False,
) -> ModelVersion:
    """Publish a model with its training ``history``, per-split ``metrics`` and any extra reports.

    Set ``scored`` if ``dataset`` already contains the model's predictions.
    """
    model = trained.model
    if model.target == PRICE_TARGET:
        metrics = regression_metrics(
            dataset if scored else price_predictions(model, dataset), ["split"]
        )
    else:
        metrics = status_metrics(
            dataset if scored else predict_status(model, dataset), ["split"]
        )
    standard_reports = {"history": trained.history, "metrics": metrics}
    return store.publish(model, run_date, {**standard_reports, **(reports or {})})


def run_training(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    model_dir: str,
    run_date: date,
    settings: TrainingSettings = PREPARED_SETTINGS,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate the price model on prepared files; return predictions for complete rows.

    The model uses vocabulary indexes and post-auction features, so it belongs in a separate store
    from the serving models. It is saved with a copy of the vocabularies so that the next
    preparation run can't invalidate it. By default, they are read from a sibling of ``train_dir``.
    """
    default_vocabulary_dir = PreparedFolders.under(
        dirname(train_dir.rstrip("/"))
    ).vocabulary
    vocabulary = materialize(
        Vocabulary.load(spark, vocabulary_dir or default_vocabulary_dir).entries
    )
    prepared = read_prepared_sets(spark, train_dir, test_dir).drop("width")
    splits = materialize(validation_holdout(prepared, seed=settings.seed))
    dataset = drop_incomplete(splits)
    train = dataset.filter(in_split(TRAIN))
    untrained = initial_model(dataset, settings)
    reports = {
        "vocabulary": vocabulary,
        "missing_counts": missing_counts(splits.filter(~in_split(TEST)).drop("split")),
        "training_statistics": describe_features(train),
        # Materialize eagerly so that incompatible inputs fail before the long training run.
        "trial_predictions": materialize(
            price_predictions(untrained, head_batch(train))
        ),
    }
    trained = fit_model(untrained, dataset, settings)
    publish_trained_model(
        ModelStore(spark, model_dir), run_date, trained, dataset, reports
    )
    return price_predictions(trained.model, dataset)


def run_retrain(
    spark: SparkSession,
    log_dir: str,
    run_date: date,
    model_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    traffic_share: float = 1.0,
    settings: TrainingSettings = PRICE_SETTINGS,
    min_rows: int = 1,
) -> DataFrame:
    """Retrain and publish the serving price model, and return the reloaded model's predictions.

    With fewer than ``min_rows`` training rows, the job fails and the previous model stays active.
    """
    events = scan_recent_days(spark, log_dir, run_date, lookback_days)
    bids = clean_priced_bids(sample_traffic(events, traffic_share, settings.seed))
    dataset = auction_split(bids, settings.seed)
    require_training_rows(dataset, min_rows)
    store = ModelStore(spark, model_dir)
    version = publish_trained_model(
        store, run_date, train_model(dataset, settings), dataset
    )
    return price_predictions(store.load(version), dataset)


@stage_scope()
def run_status_training(
    spark: SparkSession,
    log_dir: str,
    run_date: date,
    model_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    traffic_share: float = 1.0,
    settings: TrainingSettings = STATUS_SETTINGS,
    min_rows: int = 1,
) -> ModelVersion:
    """Retrain and publish the status model, as `run_retrain` does for the price model."""
    events = scan_recent_days(spark, log_dir, run_date, lookback_days)
    sampled = sample_traffic(events, traffic_share, settings.seed)
    bids = filter_known_status(auction_bids(sampled, rescan=True))
    dataset = auction_split(materialize(bids), settings.seed)
    require_training_rows(dataset, min_rows)
    trained = train_model(dataset, settings, STATUS_TARGET)
    return publish_trained_model(
        ModelStore(spark, model_dir), run_date, trained, dataset
    )


def require_training_rows(dataset: DataFrame, min_rows: int) -> None:
    """Raise if the train split has fewer than ``min_rows`` rows, e.g. after a logging outage."""
    if min_rows and (row_count := dataset.filter(in_split(TRAIN)).count()) < min_rows:
        raise ValueError(
            f"Found {row_count} training rows, but a model needs at least {min_rows}"
        )
