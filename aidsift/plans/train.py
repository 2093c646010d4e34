"""Training jobs: fit a model on the message store and save it with an evaluation report."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from aidsift.cluster import materialize
from aidsift.models.classifier import ClassifierConfig
from aidsift.models.search import FOREST_GRID, Trial, best_trial, cross_validate
from aidsift.models.training_data import KEY_COLUMN, TrainingData
from aidsift.operators.balancing import sample_weight
from aidsift.operators.evaluation import Quality
from aidsift.operators.labels import multi_hot_to_array, get_labels_from_columns
from aidsift.sources import schemas
from aidsift.sources.dictionaries import Lexicon
from aidsift.sources.folders import write_json

log = logging.getLogger(__name__)

REPORT_FILE = "training_report.json"


@dataclass(frozen=True)
class TrainingSet:
    """The store's labelled rows, with its label names and row counts."""

    rows: DataFrame
    labels: list[str]
    stored_rows: int
    labelled_rows: int


@dataclass(frozen=True)
class TrainingReport:
    """The best hyperparameters and their metrics on the held-out test set."""

    winner: ClassifierConfig
    trials: Sequence[Trial]
    quality: Quality


def read_training_set(spark: SparkSession, table: str) -> TrainingSet:
    """Read ``msg_seq``, ``cleaned_message`` and ``labels`` of the store's labelled rows."""
    store_df = spark.read.parquet(table)
    schemas.check_schema(store_df.schema, schemas.STORE, table)
    counts = store_df.selectExpr("count(*)", "count_if(label_sum > 0)").first()
    log.info("The store has %d rows, of which %d have a label", *counts)
    labelled = multi_hot_to_array(store_df.filter("label_sum > 0"))
    return TrainingSet(
        labelled.select("msg_seq", "cleaned_message", "labels"),
        get_labels_from_columns(store_df),
        *counts,
    )


def train(
    spark: SparkSession,
    table: str,
    model_folder: str,
    lexicon: Lexicon,
    config: ClassifierConfig = ClassifierConfig(),
) -> None:
    """Fit a classifier with ``config`` on the store's training split and save the model."""
    training_set = read_training_set(spark, table)
    TrainingData.prepare(training_set.rows, training_set.labels, lexicon).fit(
        config
    ).save(model_folder)


def tune_and_evaluate(
    spark: SparkSession,
    table: str,
    model_folder: str,
    lexicon: Lexicon,
    grid: Sequence[ClassifierConfig] = FOREST_GRID,
) -> TrainingReport:
    """Run a grid search, refit the best config on all training rows, then save and evaluate it.

    The test set is excluded from vocabulary building, model selection and fitting. The model is
    saved before evaluation, so a failed evaluation does not lose it. The report is saved with it.
    """
    training_set = read_training_set(spark, table)
    data = TrainingData.prepare(training_set.rows, training_set.labels, lexicon)
    trials = cross_validate(data, grid)
    best_config = best_trial(trials).recipe
    log.info("Best settings: %s", best_config)
    classifier = data.fit(best_config)
    classifier.save(model_folder)

    quality = Quality.of(data.verdicts(classifier), data.labels)
    search_results = {
        "winner": asdict(best_config),
        "trials": [asdict(trial) for trial in trials],
    }
    _write_training_report(training_set, quality, search_results, model_folder)
    return TrainingReport(best_config, trials, quality)


def train_weighted(
    spark: SparkSession,
    table: str,
    model_folder: str,
    lexicon: Lexicon,
    config: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Fit on a stratified split, with per-message sample weights that offset label imbalance.

    Saves the model and a test set report. Returns each labelled row with its ``split`` and
    ``actual`` labels, plus ``weight`` for training rows or ``predicted`` labels for test rows.
    """
    training_set = read_training_set(spark, table)
    data = TrainingData.prepare(
        training_set.rows, training_set.labels, lexicon, stratified=True
    )
    # The spread of the log weights grows with the square root of the number of labels. Without
    # damping, a few messages with many rare labels would outweigh all the others combined.
    config = replace(
        config, weight_power=config.weight_power or max(len(data.labels), 1) ** -0.5
    )
    classifier = data.fit(config)
    classifier.save(model_folder)

    predictions = materialize(classifier.predict(data.test, KEY_COLUMN).drop("tokens"))
    _write_training_report(
        training_set,
        Quality.of(predictions, data.labels),
        {"recipe": asdict(config)},
        model_folder,
    )
    weighted = data.train.withColumn(
        "weight", sample_weight(data.counts, config.weight_power)
    )
    combined = weighted.withColumnRenamed("labels", "actual").unionByName(
        predictions, True
    )
    return combined.select(KEY_COLUMN, "split", "weight", "actual", "predicted")


def _write_training_report(
    training_set: TrainingSet, quality: Quality, settings: dict, model_folder: str
) -> None:
    log.info("Quality on the test rows:\n%s", quality)
    counts = {
        "stored_rows": training_set.stored_rows,
        "labelled_rows": training_set.labelled_rows,
    }
    report = counts | settings | quality.summary()
    write_json(training_set.rows.sparkSession, f"{model_folder}/{REPORT_FILE}", report)
