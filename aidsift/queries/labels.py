"""Queries that profile the label file and the label distribution across messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, size

from aidsift.cluster import resolve_output_dir, repartition_if_needed
from aidsift.functions.label_sets import (
    column_name,
    parse_labels_strict,
    parse_labels_loose,
    multi_hot_encode,
)
from aidsift.operators import label_statistics as statistics
from aidsift.operators import labels as label_file
from aidsift.operators.consolidation import label_messages
from aidsift.operators.labels import label_names, label_table, widen
from aidsift.plans.overview import refresh_charts
from aidsift.sources.store import replace_table
from aidsift.sources.tables import Tables


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label names found in ``categories``, with their column names and indexes."""
    return label_file.describe_vocabulary(Tables(spark, data_dir).categories)


def label_item_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct item in the ``categories`` strings, with its validity and frequency."""
    return label_file.profile_label_items(Tables(spark, data_dir).categories)


def multi_hot_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the label file with a 0/1 column per label, and return those columns as ``flags``."""
    categories_df = Tables(spark, data_dir).categories
    labels = label_names(categories_df)
    parsed_df = _add_label_columns(
        categories_df, parse_labels_strict(col("categories"))
    )
    wide_df = replace_table(
        widen(parsed_df, labels), resolve_output_dir(spark, "label-matrix", output)
    )
    flags = array(*map(column_name, labels)).cast("array<int>").alias("flags")
    return wide_df.select("cat_seq", "id", flags, "label_sum")


def loose_multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labels with the CSV loader's substring rule, to compare with ``multi_hot_labels``."""
    categories_df = Tables(spark, data_dir).categories
    labels = label_names(categories_df)
    parsed_df = _add_label_columns(
        categories_df, parse_labels_loose(col("categories"), labels)
    )
    flags = multi_hot_encode(col("labels"), labels).alias("flags")
    return parsed_df.select("cat_seq", "id", flags, "label_sum")


def substring_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra rows per label that substring matching finds over exact matching."""
    categories_df = Tables(spark, data_dir).categories
    return label_file.substring_drift(categories_df, label_names(categories_df))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that have conflicting label sets."""
    return label_file.find_label_conflicts(Tables(spark, data_dir).categories)


def labels_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label matrix in long format: one row per message and label, with a 0/1 ``y``."""
    tables = Tables(spark, data_dir)
    messages_df = label_messages(tables.messages, tables.categories)
    exploded_df = label_file.explode_by_label(
        messages_df, label_names(tables.categories)
    )
    return exploded_df.select("msg_seq", "label", "y")


def label_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of messages with each label, marking the most frequent label."""
    tables = Tables(spark, data_dir)
    return statistics.label_percentages(
        _count_label_sets(tables), label_table(tables.categories)
    )


def label_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled, single-label and multi-label messages."""
    return statistics.label_coverage(_count_label_sets(Tables(spark, data_dir)))


def label_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the number of labels per message."""
    return statistics.label_count_histogram(_count_label_sets(Tables(spark, data_dir)))


def label_set_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of messages for each label combination."""
    return statistics.label_set_frequencies(_count_label_sets(Tables(spark, data_dir)))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label co-occurrence, which indicates whether a classifier chain could help."""
    return statistics.cooccurrence(_count_label_sets(Tables(spark, data_dir)))


def label_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of messages with each label, per genre (source channel)."""
    tables = Tables(spark, data_dir)
    return statistics.label_shares_by_genre(
        _count_label_sets(tables, "genre"), label_names(tables.categories)
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per genre."""
    return statistics.genre_counts(Tables(spark, data_dir).messages)


def refresh_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data series for the three overview charts as JSON, and return them."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, "overview", output)
    return refresh_charts(tables.messages, tables.categories, output_dir)


def _add_label_columns(categories_df: DataFrame, labels_col: Column) -> DataFrame:
    parsed_df = repartition_if_needed(categories_df, "cat_seq").select(
        "cat_seq", "id", labels_col.alias("labels")
    )
    return parsed_df.withColumn("label_sum", size("labels"))


def _count_label_sets(tables: Tables, *group_columns: str) -> DataFrame:
    return statistics.count_label_sets(
        tables.messages, tables.categories, *group_columns
    )
