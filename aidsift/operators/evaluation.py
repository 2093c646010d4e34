"""Evaluation metrics for multi-label predictions.

The metrics take a ``predictions`` DataFrame: one row per prediction, with the sorted label arrays
``actual`` and ``predicted``. It can hold test set rows or logged calls to external classifiers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    count_if,
    desc,
    expr,
    format_number,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from aidsift.cluster import materialize
from aidsift.functions.expressions import safe_divide
from aidsift.functions.label_sets import label_array
from aidsift.operators.labels import explode_by_label
from aidsift.operators.ordering import add_running_totals

METRICS = ("precision", "recall", "f1")
MAJORITY_SHARE = 0.5


@dataclass(frozen=True)
class Quality:
    """One model's per-label metrics, as a DataFrame and as sorted dicts, and their averages."""

    by_label: DataFrame
    lines: list[dict]
    averages: list[dict]

    @classmethod
    def of(cls, predictions: DataFrame, labels: Sequence[str]) -> "Quality":
        """Evaluate the predictions, materializing them once. All metrics are 0 for empty input."""
        predictions = materialize(predictions.select("actual", "predicted"))
        zero_row = predictions.sparkSession.range(1).select(
            label_array(), label_array(), "id"
        )
        counts = _confusion_matrix(
            _count_outcomes(predictions, ()).union(zero_row), labels, ()
        )
        by_label = materialize(add_metrics(counts))
        label_rows = sorted(by_label.collect())
        avg_rows = averages(predictions, labels).collect()
        return cls(
            by_label,
            [row.asDict() for row in label_rows],
            [row.asDict() for row in avg_rows],
        )

    def summary(self) -> dict:
        """Return the averages and per-label metrics as a JSON-serializable dict."""
        return {"averages": self.averages, "by_label": self.lines}

    def __str__(self) -> str:
        """Format the metrics as a text table with three decimal places."""
        table = [f"{'':24}" + "".join(f"{name:>10}" for name in (*METRICS, "support"))]
        for row in (*self.lines, *self.averages):
            name = row.get("label") or f"{row['average']} average"
            metric_text = "".join(f"{row[metric]:10.3f}" for metric in METRICS)
            table.append(f"{name:24}{metric_text}{row['support']:10}")
        return "\n".join(table)


def confusion(
    predictions: DataFrame, labels: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute the confusion matrix and accuracy for each label."""
    return _confusion_matrix(
        _count_outcomes(predictions, group_cols), labels, group_cols
    )


def add_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and support to rows that have ``tp``, ``fp`` and ``fn``."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return confusion_counts.withColumns(
        {**_metric_columns(tp, fp, fn), "support": tp + fn}
    )


def averages(
    predictions: DataFrame, labels: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute micro, macro, weighted and samples (per-message) averages of precision, recall and F1."""
    outcomes = materialize(_count_outcomes(predictions, group_cols))
    row_count = col("rows")
    support = col("support")
    # After the union, `support` is null on outcome rows and `rows` is null on label rows,
    # so each weight applies only to its own row type.
    label_metrics = add_metrics(_confusion_matrix(outcomes, labels, group_cols))
    sample_metrics = outcomes.select(
        *group_cols, row_count, *_alias_columns(_metric_columns(*_label_counts()))
    )
    is_label = support.isNotNull()
    avg_metrics = {
        "micro": _metric_columns(F.sum("tp"), F.sum("fp"), F.sum("fn")),
        "macro": _weighted_means(is_label.cast("int")),
        "weighted": _weighted_means(support),
        "samples": _weighted_means(row_count),
    }
    structs = [
        struct(lit(avg).alias("average"), *_alias_columns(m))
        for avg, m in avg_metrics.items()
    ]
    return (
        label_metrics.unionByName(sample_metrics, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(array(*structs).alias("lines"), F.sum(support).alias("support"))
        .filter(is_label)
        .select(*group_cols, inline("lines"), support)
    )


def micro_average(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the number of ``calls`` and their micro-averaged precision, recall and F1."""
    totals = (F.sum(count) for count in _label_counts())
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("calls"), *_alias_columns(_metric_columns(*totals))
    )


def compute_exact_match(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact-match ratio (subset accuracy), the ``score`` used for tuning."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("calls"),
        count_if(col("actual") == col("predicted")).alias("exact_calls"),
    )
    return counts.withColumn("score", safe_divide(col("exact_calls"), col("calls")))


def rank_models(predictions: DataFrame) -> DataFrame:
    """Compute each model's exact-match score and flag the top model as ``best``."""
    rank = row_number().over(Window.orderBy(desc("score"), "model"))
    return compute_exact_match(predictions, "model").withColumn("best", rank == 1)


def choose_metric(metrics: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Select precision as the metric for majority labels and recall for the others.

    False positives on a common label overload the teams, while a false negative on a rare label
    leaves a need unanswered.
    """
    share = safe_divide(col("carriers"), col("all_rows"))
    is_majority = share >= MAJORITY_SHARE
    return metrics.join(label_counts, "label").select(
        "model",
        "label",
        share.alias("share"),
        when(is_majority, "precision").otherwise("recall").alias("metric"),
        when(is_majority, col("precision"))
        .otherwise(col("recall"))
        .alias("metric_value"),
        "f1",
    )


def f1_by_label_frequency(metrics: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return each label's F1 with its message count and frequency rank."""
    ranked = label_counts.withColumn(
        "count_rank", F.rank().over(Window.orderBy(desc("carriers")))
    )
    return metrics.join(ranked, "label").select(
        "model", "label", "carriers", "count_rank", "f1"
    )


def roc_curve(label_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the true and false positive rates against ``y_true`` at each distinct ``score``."""
    tp = col("positives_total") - col("positives_before")
    fp = col("negatives_total") - col("negatives_before")
    return _cumulative_counts_by_score(label_scores, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "positives_total").alias("tpr"),
        try_divide(fp, "negatives_total").alias("fpr"),
    )


def roc_auc(label_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, ties counting half."""
    negatives_below = col("negatives_before") + col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = try_divide(
        F.sum(col("positives") * negatives_below), positives.cast("double") * negatives
    )
    return (
        _cumulative_counts_by_score(label_scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
        )
    )


def format_report(metrics: DataFrame, *order_cols: str) -> DataFrame:
    """Sort the results for display and format double columns to three decimal places."""
    double_cols = [name for name, data_type in metrics.dtypes if data_type == "double"]
    return metrics.orderBy(*order_cols).withColumns(
        {c: format_number(c, 3) for c in double_cols}
    )


def _count_outcomes(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("rows")
    )


def _confusion_matrix(
    outcomes: DataFrame, labels: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    cell_index = 2 * col("y") + array_contains("predicted", col("label")).cast("int")
    counts = [
        F.sum(when(cell_index == i, col("rows")).otherwise(0)).alias(name)
        for i, name in enumerate(("tn", "fp", "fn", "tp"))
    ]
    return (
        explode_by_label(outcomes, labels, "actual")
        .groupBy(*group_cols, "label")
        .agg(*counts)
        .withColumn("accuracy", safe_divide(expr("tn + tp"), expr("tn + fp + fn + tp")))
    )


def _label_counts() -> tuple[Column, Column, Column]:
    """Return the per-row counts of true positives, false positives and false negatives."""
    tp = size(array_intersect("actual", "predicted"))
    return tp, size("predicted") - tp, size("actual") - tp


def _metric_columns(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _weighted_means(weight: Column) -> dict[str, Column]:
    return {
        name: safe_divide(F.sum(col(name) * weight), F.sum(weight)) for name in METRICS
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _cumulative_counts_by_score(
    label_scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the positives and negatives at each distinct score, below it and in total."""
    score_counts = label_scores.groupBy(*group_cols, "score").agg(
        count_if(col("y_true") == 1).alias("positives"),
        count_if(col("y_true") == 0).alias("negatives"),
    )
    return add_running_totals(
        materialize(score_counts), group_cols, "score", ["positives", "negatives"]
    )
