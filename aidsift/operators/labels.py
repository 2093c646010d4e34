"""Operators on the label file: vocabulary, current labels per id, and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    posexplode,
    right,
    sort_array,
    struct,
    when,
)

from aidsift.cluster import collect_bounded, materialize
from aidsift.functions import label_sets
from aidsift.functions.label_sets import (
    COLUMN_PREFIX,
    column_name,
    parse_labels_strict,
    label_array,
)
from aidsift.operators.joins import semi_join
from aidsift.operators.ordering import add_row_index_by_name

# Vocabulary size limit for operations that create a column, a model or an exploded row per label.
MAX_LABELS = 10_000

# Whole-stage codegen supports at most 100 columns, so leave room for the non-label columns.
_MAX_DENSE_LABELS = 90
# In an aggregation, a row and its key use about as much memory as this many count columns.
_MAX_COLUMNS_PER_SET_LABEL = 10


def label_table(categories: DataFrame) -> DataFrame:
    """Return the label vocabulary as a DataFrame with one row per ``label`` and no size limit."""
    item = col("item")
    return (
        categories.select("categories")
        .distinct()
        .select(explode(label_sets.items("categories")).alias("item"))
        .filter(label_sets.is_valid_item(item))
        .select(label_sets.item_name(item).alias("label"))
        .distinct()
    )


def label_names(categories: DataFrame) -> list[str]:
    """Collect the label vocabulary in code point order, the order used by every label list."""
    rows = collect_bounded(label_table(categories), MAX_LABELS, "label names")
    return sorted(row.label for row in rows)


def dense_label_names(categories: DataFrame) -> list[str] | None:
    """Return the labels set in any row, if a column per label is smaller than a row per set label.

    Return ``None`` if there are too many labels or they are too sparse.
    """
    string_counts = _count_by_label_string(filter_valid_label_rows(categories))
    exploded_labels = posexplode(parse_labels_strict(col("categories"))).alias(
        "place", "label"
    )
    counts = (
        string_counts.select("copies", exploded_labels)
        .groupBy("label")
        .agg(
            F.sum("copies").alias("carriers"),
            _sum_counts_where(col("place") == 0).alias("first"),
        )
        .take(_MAX_DENSE_LABELS + 1)
    )
    num_labelled = sum(r.first for r in counts)
    num_positives = sum(r.carriers for r in counts)
    if (
        len(counts) > _MAX_DENSE_LABELS
        or num_labelled * len(counts) > num_positives * _MAX_COLUMNS_PER_SET_LABEL
    ):
        return None
    return sorted(row.label for row in counts)


def describe_vocabulary(categories: DataFrame) -> DataFrame:
    """Return each label with its column name, its index and the vocabulary size."""
    indexed, total = add_row_index_by_name(label_table(categories), "label")
    return indexed.select(
        "label",
        concat(lit(COLUMN_PREFIX), "label").alias("column_name"),
        col("row_index").cast("int").alias("label_index"),
        lit(total).alias("label_total"),
    )


def filter_valid_label_rows(categories: DataFrame) -> DataFrame:
    """Keep the label rows with a non-null id and label string."""
    return categories.filter("id IS NOT NULL AND categories IS NOT NULL")


def latest_categories(categories: DataFrame) -> DataFrame:
    """Return the latest non-null label string for each id, with its ``cat_seq``."""
    return _latest_per_id(filter_valid_label_rows(categories), "categories")


def current_labels(categories: DataFrame) -> DataFrame:
    """Return the ``cat_seq`` and parsed ``labels`` of the latest label string for each id.

    Raw strings also list every unset label, so they are parsed first to shrink the sort and shuffle.
    """
    labels = label_sets.join_labels(parse_labels_strict(col("categories"))).alias(
        "labels"
    )
    latest = _latest_per_id(
        filter_valid_label_rows(categories).select("id", "cat_seq", labels), "labels"
    )
    return latest.withColumn("labels", label_sets.split_labels(col("labels")))


def explode_by_label(
    df: DataFrame, labels: Sequence[str], labels_col: str = "labels"
) -> DataFrame:
    """Explode each row into one per ``label``, with ``y`` 1 if ``labels_col`` contains it, else 0."""
    exploded = df.withColumn("label", explode(label_array(labels)))
    return exploded.withColumn(
        "y", array_contains(labels_col, col("label")).cast("int")
    )


def widen(
    df: DataFrame, labels: Sequence[str], labels_col: str = "labels"
) -> DataFrame:
    """Replace the array column ``labels_col`` with multi-hot ``Cat_<label>`` columns at its position."""
    flag_exprs = [
        f"int(array_contains({labels_col}, '{name}')) AS {column_name(name)}"
        for name in labels
    ]
    col_index = df.columns.index(labels_col)
    return df.selectExpr(
        *df.columns[:col_index], *flag_exprs, *df.columns[col_index + 1 :]
    )


def get_labels_from_columns(wide_df: DataFrame) -> list[str]:
    """Return the sorted labels of a wide table from its column names, regardless of column order."""
    flag_cols = [name for name in wide_df.columns if name.startswith(COLUMN_PREFIX)]
    return sorted(name.removeprefix(COLUMN_PREFIX) for name in flag_cols)


def multi_hot_to_array(wide_df: DataFrame, output_col: str = "labels") -> DataFrame:
    """Replace the multi-hot columns of a wide table with a sorted array of the labels that are set."""
    labels = get_labels_from_columns(wide_df)
    concat_args = "".join(
        f", if({column_name(label)} = 1, '{label}', NULL)" for label in labels
    )
    array_expr = expr(f"array_remove(split(concat_ws(';'{concat_args}), ';'), '')")
    return wide_df.withColumn(output_col, array_expr).drop(*map(column_name, labels))


def profile_label_items(categories: DataFrame) -> DataFrame:
    """Return each distinct raw item, split into name and suffix, with its frequency."""
    # Explode each string's distinct items (for row counts), then all its items (for occurrences).
    exploded_items = (
        _count_by_label_string(categories)
        .withColumn("items", label_sets.items(col("categories")))
        .withColumn("distinct_items", array_distinct("items"))
        .selectExpr("*", "posexplode(concat(distinct_items, items)) AS (place, item)")
        .selectExpr(
            "item",
            "copies",
            "first_cat_seq",
            "place < size(distinct_items) AS is_first",
        )
    )
    totals = exploded_items.groupBy("item").agg(
        _sum_counts_where(~col("is_first")).alias("occurrences"),
        _sum_counts_where(col("is_first")).alias("row_count"),
        F.min("first_cat_seq").alias("first_cat_seq"),
    )
    item = col("item")
    return totals.select(
        item,
        left(item, length(item) - 2).alias("name"),
        right(item, lit(2)).alias("suffix"),
        label_sets.is_valid_item(item).alias("valid"),
        "occurrences",
        "row_count",
        "first_cat_seq",
    )


def substring_drift(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count the rows that set each label under exact, substring and loose (substring or null) matching."""
    label_string = col("categories")
    string_counts = _count_by_label_string(categories).withColumn(
        "labels", parse_labels_strict(label_string)
    )
    has_substring = label_string.contains(concat("label", lit("-1")))
    counts = (
        explode_by_label(string_counts, labels)
        .groupBy("label")
        .agg(
            _sum_counts_where(col("y") == 1).alias("exact_rows"),
            _sum_counts_where(has_substring).alias("substring_rows"),
            _sum_counts_where(has_substring | label_string.isNull()).alias(
                "loose_rows"
            ),
        )
    )
    return counts.withColumn("extra_rows", col("loose_rows") - col("exact_rows"))


def find_label_conflicts(categories: DataFrame) -> DataFrame:
    """Find the ids with conflicting label rows, and the labels on which they differ.

    The only collected list has one entry per label, so an id can safely have any number of rows.
    """
    id_strings = filter_valid_label_rows(categories).groupBy("id", "categories")
    id_strings = materialize(
        id_strings.agg(count("*").alias("rows"), F.max("cat_seq").alias("last"))
    )
    # Few ids have multiple distinct strings, and only those need parsing.
    candidate_ids = materialize(
        id_strings.groupBy("id").count().filter("count > 1").select("id")
    )
    set_counts = (
        semi_join(id_strings, candidate_ids, "id", salt_by="last")
        .groupBy("id", parse_labels_strict(col("categories")).alias("labels"))
        .agg(F.sum("rows").alias("versions"), F.max("last").alias("cat_seq"))
    )
    # Append a null sentinel label to every set; its aggregates are the totals for the id.
    label_counts = (
        set_counts.withColumn(
            "label", explode(array_append("labels", lit(None).cast("string")))
        )
        .groupBy("id", "label")
        .agg(
            F.sum("versions").alias("versions"),
            count("*").alias("sets"),
            F.max("cat_seq").alias("cat_seq"),
        )
    )
    id_stats = label_counts.groupBy("id").agg(
        F.max("versions").alias("versions"),
        F.max("sets").alias("label_sets"),
        collect_list(struct("label", "sets")).alias("votes"),
        F.max("cat_seq").alias("latest_cat_seq"),
    )
    conflicts = F.filter("votes", lambda entry: entry.sets < col("label_sets"))
    conflicting_labels = sort_array(conflicts.label).alias("disputed")
    return id_stats.filter("label_sets > 1").select(
        "id", "versions", "label_sets", conflicting_labels, "latest_cat_seq"
    )


def _latest_per_id(df: DataFrame, value_col: str) -> DataFrame:
    agg_exprs = F.max("cat_seq").alias("cat_seq"), max_by(value_col, "cat_seq").alias(
        value_col
    )
    return df.groupBy("id").agg(*agg_exprs)


def _count_by_label_string(categories: DataFrame) -> DataFrame:
    """Count rows per label string. Most rows share a few strings, so this is cheaper than parsing each."""
    return categories.groupBy("categories").agg(
        count("*").alias("copies"), F.min("cat_seq").alias("first_cat_seq")
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
