"""Label distribution statistics for the stored messages.

Every report is derived from ``count_label_sets``: one row per label combination, with its
``row_count``. That aggregate is much smaller than the messages table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from aidsift.cluster import materialize
from aidsift.functions.label_sets import COLUMN_PREFIX, label_array
from aidsift.operators.consolidation import drop_null_messages
from aidsift.operators.joins import force_shuffle_join
from aidsift.operators.labels import current_labels, explode_by_label


def count_label_sets(
    messages: DataFrame, categories: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the messages with non-null text, grouped by ``labels`` and ``group_cols``.

    Messages are pre-aggregated by id, so a heavily repeated id does not skew the join.
    """
    id_counts = (
        drop_null_messages(messages)
        .groupBy("id", *group_cols)
        .agg(count("*").alias("row_count"))
    )
    return (
        id_counts.join(force_shuffle_join(current_labels(categories)), "id", "left")
        .groupBy(*group_cols, coalesce("labels", label_array()).alias("labels"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def carriers(set_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the messages per ``label`` (``carriers``) and in total (``all_rows``), including zeros.

    The vocabulary must contain every label in ``set_counts`` and may be of any size.
    """
    set_counts = materialize(set_counts.select("labels", "row_count"))
    exploded = set_counts.select(explode("labels").alias("label"), "row_count")
    by_label = exploded.union(vocabulary.select("label", lit(0))).groupBy("label")
    counts = by_label.agg(F.sum("row_count").alias("carriers"))
    return counts.withColumn("all_rows", coalesce(_total_row_count(set_counts), lit(0)))


def label_percentages(set_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the percentage of messages with each label and flag the most frequent label."""
    counts = materialize(carriers(set_counts, vocabulary))
    top_label = counts.agg(min_by("label", struct(-col("carriers"), "label"))).scalar()
    return counts.select(
        "label",
        "carriers",
        (bround(try_divide("carriers", "all_rows"), 4) * 100).alias("percentage"),
        (col("label") == top_label).alias("largest"),
    )


def label_shares_by_genre(set_counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute each label's share of messages per genre; ``set_counts`` must be grouped by genre."""
    grouped = explode_by_label(
        set_counts.filter(col("genre").isNotNull()), labels
    ).groupBy("genre", "label")
    counts = grouped.agg(
        F.sum("row_count").alias("genre_rows"),
        _count_rows_where(col("y") == 1).alias("carriers"),
    )
    return counts.withColumn("share", col("carriers") / col("genre_rows"))


def label_coverage(set_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of unlabelled, single-label and multi-label message counts."""
    size = F.size("labels")
    total, unlabelled, single_label = (
        _count_rows_where(c) for c in (lit(True), size == 0, size == 1)
    )
    return set_counts.agg(
        total.alias("stored_rows"),
        unlabelled.alias("unlabelled"),
        single_label.alias("single_label"),
        _count_rows_where(size > 1).alias("multi_label"),
        try_divide(unlabelled, total).alias("unlabelled_share"),
        try_divide(single_label, total).alias("single_share"),
        F.min(when(size > 1, size)).alias("min_labels"),
        F.max(when(size > 1, size)).alias("max_labels"),
    )


def label_set_frequencies(set_counts: DataFrame) -> DataFrame:
    """Return each label combination with its count and its share of all messages."""
    set_counts = materialize(set_counts)
    return set_counts.select(
        array_join("labels", ";").alias("label_set"),
        F.size("labels").alias("label_sum"),
        "row_count",
        (col("row_count") / _total_row_count(set_counts)).alias("share"),
    )


def cooccurrence(set_counts: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of labels."""
    set_counts = materialize(set_counts)
    pairs = (
        set_counts.withColumn("label_a", explode("labels"))
        .withColumn("label_b", explode("labels"))
        .groupBy("label_a", "label_b")
        .agg(F.sum("row_count").alias("together"))
    )
    # A label's self-pair has its highest count, so these maxima are the per-label message counts.
    count_a = F.max("together").over(Window.partitionBy("label_a"))
    count_b = F.max("together").over(Window.partitionBy("label_b"))
    return (
        pairs.withColumn("share_of_a", col("together") / count_a)
        .withColumn(
            "lift", col("share_of_a") / (count_b / _total_row_count(set_counts))
        )
        .filter(col("label_a") != col("label_b"))
    )


def genre_counts(messages: DataFrame) -> DataFrame:
    """Count the messages with non-null text per genre (exact match), excluding null genres."""
    with_genre = drop_null_messages(messages).filter(col("genre").isNotNull())
    return with_genre.groupBy("genre").agg(count("*").alias("row_count"))


def label_count_histogram(set_counts: DataFrame) -> DataFrame:
    """Count the messages by their number of labels."""
    by_size = set_counts.groupBy(F.size("labels").alias("label_sum"))
    return by_size.agg(F.sum("row_count").alias("row_count"))


def overview_series(
    set_counts: DataFrame, vocabulary: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``(bucket, amount)`` series for each overview chart, in display order.

    ``set_counts`` must be grouped by genre.
    """
    set_counts = materialize(set_counts)
    genres = (
        set_counts.filter(col("genre").isNotNull()).groupBy("genre").sum("row_count")
    )
    percentages = label_percentages(set_counts, vocabulary).dropna()
    percentages = percentages.select(
        concat(lit(COLUMN_PREFIX), "label").alias("name"), "percentage"
    )
    series = {
        "genre": genres.orderBy("genre"),
        "label_percentage": percentages.orderBy("name"),
        "label_count": label_count_histogram(set_counts).orderBy(
            desc("row_count"), "label_sum"
        ),
    }
    cast_cols = col("bucket").cast("string"), col("amount").cast("double")
    return {
        chart: df.toDF("bucket", "amount").select(*cast_cols)
        for chart, df in series.items()
    }


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("row_count"))), lit(0))


def _total_row_count(set_counts: DataFrame) -> Column:
    return set_counts.agg(F.sum("row_count")).scalar()
