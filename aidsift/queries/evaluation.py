"""Evaluate the external classifiers in the prediction log against the ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from aidsift.cluster import materialize, resolve_output_dir
from aidsift.operators import evaluation, label_statistics, prediction_log
from aidsift.operators.joins import find_hot_keys
from aidsift.operators.labels import label_names, label_table
from aidsift.sources.tables import Tables


class _LoggedCalls:
    """The logged model calls in a data directory, joined to their ground truth labels."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = tables = Tables(spark, data_dir)
        self.labels = label_names(tables.categories)
        self.calls = prediction_log.join_ground_truth(
            tables.prediction_log, tables.categories, self.labels
        )

    def cells(self) -> DataFrame:
        return prediction_log.cells(self.calls, self.labels)

    def confusion(self) -> DataFrame:
        return evaluation.confusion(self.calls, self.labels, "model")

    def measures(self) -> DataFrame:
        metrics = evaluation.add_metrics(self.confusion())
        return metrics.select("model", "label", *evaluation.METRICS, "support")

    def carriers(self) -> DataFrame:
        label_set_counts = label_statistics.count_label_sets(
            self.tables.messages, self.tables.categories
        )
        return label_statistics.carriers(
            label_set_counts, label_table(self.tables.categories)
        )


def prediction_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per call and label, with the ground truth, score and prediction."""
    return _LoggedCalls(spark, data_dir).cells()


def confusion_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and accuracy per label."""
    return _LoggedCalls(spark, data_dir).confusion()


def prf_by_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return precision, recall, F1 and support per model and label, and write a TSV report."""
    metrics = materialize(_LoggedCalls(spark, data_dir).measures())
    path = resolve_output_dir(spark, "quality-report", output)
    evaluation.format_report(metrics, "model", "label").write.csv(
        path, sep="\t", header=True
    )
    return metrics


def prf_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's micro, macro, weighted and per-call average precision, recall and F1."""
    logged_calls = _LoggedCalls(spark, data_dir)
    return evaluation.averages(logged_calls.calls, logged_calls.labels, "model")


def exact_match_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact match ratio (all labels correct) and flag the best model."""
    return evaluation.rank_models(_LoggedCalls(spark, data_dir).calls)


def metric_choice_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision for labels present on most messages and recall for the rest, alongside F1."""
    logged_calls = _LoggedCalls(spark, data_dir)
    return evaluation.choose_metric(logged_calls.measures(), logged_calls.carriers())


def label_perf_vs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's F1 and message count, to show where rare labels perform poorly."""
    logged_calls = _LoggedCalls(spark, data_dir)
    return evaluation.f1_by_label_frequency(
        logged_calls.measures(), logged_calls.carriers()
    )


def quality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's micro-averaged metrics per genre (source channel)."""
    logged_calls = _LoggedCalls(spark, data_dir)
    hot_keys = find_hot_keys(logged_calls.tables.prediction_log, "id")
    calls = prediction_log.add_genre(
        logged_calls.calls, logged_calls.tables.messages, hot_keys
    )
    return evaluation.micro_average(calls, "model", "genre")


def roc_curve_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and false positive rates at every score threshold, per model and label."""
    return evaluation.roc_curve(_LoggedCalls(spark, data_dir).cells(), "model", "label")


def roc_auc_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC AUC, a threshold-independent measure of ranking quality, per model and label."""
    return evaluation.roc_auc(_LoggedCalls(spark, data_dir).cells(), "model", "label")


def display_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored call with human-readable lists of its flagged and unflagged labels."""
    tables = Tables(spark, data_dir)
    return prediction_log.format_display_results(
        tables.prediction_log, label_names(tables.categories)
    )
