"""Process the log of external classifier calls and join it to the ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    sort_array,
    transform,
)

from aidsift.functions.expressions import make_constant_lookup
from aidsift.functions.label_sets import (
    format_label_title,
    labels_above_threshold,
    label_array,
    filter_valid_scores,
)
from aidsift.operators.joins import HotKeys, find_hot_keys, lookup_join
from aidsift.operators.labels import current_labels, explode_by_label


def filter_scored_calls(log: DataFrame) -> DataFrame:
    """Keep the log rows with scores and add ``flagged``, the labels scored above the threshold."""
    return log.filter("scores IS NOT NULL").withColumn(
        "flagged", labels_above_threshold(col("scores"))
    )


def deduplicate_scored_calls(log: DataFrame) -> DataFrame:
    """Return the calls that have scores, deduplicated by ``log_id``."""
    return filter_scored_calls(log).dropDuplicates(["log_id"])


def known_flagged_labels(labels: Sequence[str]) -> Column:
    """Return a call's flagged labels that are in the label vocabulary."""
    return array_intersect("flagged", label_array(labels))


def join_ground_truth(
    log: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the scored calls that have ground truth, with their ``actual`` and ``predicted`` labels.

    The result is empty if ``labels`` is empty, since there is nothing to evaluate against.
    """
    calls = deduplicate_scored_calls(
        log.filter(col("id").isNotNull() & lit(bool(labels)))
    )
    calls = calls.withColumn("predicted", known_flagged_labels(labels))
    ground_truth = current_labels(categories).select(
        "id", col("labels").alias("actual")
    )
    return lookup_join(
        calls,
        ground_truth,
        "id",
        salt_by="log_id",
        hot=find_hot_keys(log, "id"),
        how="inner",
    )


def add_genre(
    calls: DataFrame, messages: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the genre of the first message with each call's id, dropping calls without a genre."""
    genre_by_id = (
        messages.groupBy("id").agg(min_by("genre", "msg_seq").alias("genre")).dropna()
    )
    return lookup_join(calls, genre_by_id, "id", salt_by="log_id", hot=hot, how="inner")


def cells(calls: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per labelled call and label, with ``y_true``, the highest ``score`` and ``y_pred``."""
    # Sort descending so that the first entry for each label has its highest score.
    sorted_scores = sort_array(filter_valid_scores(col("scores")), asc=False)
    scored = calls.withColumn("entries", sorted_scores).withColumn(
        "names", col("entries.label")
    )
    position = array_position("names", col("label")).cast("int")
    return explode_by_label(scored, labels, "actual").select(
        "log_id",
        "label",
        "model",
        col("y").alias("y_true"),
        coalesce(get("entries", position - 1).score, lit(0.0)).alias("score"),
        array_contains("predicted", col("label")).cast("int").alias("y_pred"),
    )


def format_display_results(log: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each scored call's flagged and unflagged labels as display titles."""
    lookup_title = make_constant_lookup(
        {label: format_label_title(label) for label in labels}, "string"
    )
    return deduplicate_scored_calls(log).select(
        "log_id",
        transform(known_flagged_labels(labels), lookup_title).alias("flagged"),
        transform(array_except(label_array(labels), "flagged"), lookup_title).alias(
            "unflagged"
        ),
    )
