"""Join messages to their labels, by id or by row position."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    size,
    when,
)

from aidsift.cluster import materialize, repartition_if_needed
from aidsift.functions.cleaning import clean_message, normalize_text
from aidsift.functions.label_sets import (
    parse_labels_strict,
    join_labels,
    label_array,
    parse_labels_loose,
    split_labels,
)
from aidsift.operators.joins import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    sample_keys,
    force_shuffle_join,
)
from aidsift.operators.labels import current_labels, latest_categories
from aidsift.operators.ordering import add_row_index


def drop_null_messages(messages: DataFrame) -> DataFrame:
    """Drop rows whose ``message`` is null; blank messages are kept."""
    return messages.filter("message IS NOT NULL")


def deduplicate_inbox(inbox: DataFrame) -> DataFrame:
    """Deduplicate an inbox scan on ``inbox_id`` to remove repeated deliveries."""
    return repartition_if_needed(
        inbox.dropDuplicates(["inbox_id"]), "inbox_id", scan=inbox
    )


def add_cleaned_message(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add the ``cleaned_message`` column."""
    return messages.withColumn(
        "cleaned_message", clean_message(col("message"), stop_words)
    )


def attach_labels(
    messages: DataFrame, labels_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join ``labels`` from a table with one row per id; unmatched messages get no labels."""
    lookup_df = labels_df.select("id", join_labels(col("labels")).alias("labels"))
    joined_df = lookup_join(messages, lookup_df, "id", salt_by="msg_seq", hot=hot)
    return joined_df.withColumn("labels", split_labels(col("labels")))


def label_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the non-null messages with their current ``labels``."""
    return attach_labels(
        drop_null_messages(messages),
        current_labels(categories),
        find_hot_keys(messages, "id"),
    )


def clean_and_label(
    messages: DataFrame, categories: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the non-null messages with ``cleaned_message`` and their current ``labels``."""
    cleaned_df = add_cleaned_message(
        drop_null_messages(repartition_if_needed(messages, "msg_seq")), stop_words
    )
    return attach_labels(
        cleaned_df, current_labels(categories), find_hot_keys(messages, "id")
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with at least one label, which are the ones used for training."""
    return df.filter(size("labels") > 0)


def consolidate(
    messages: DataFrame,
    categories: DataFrame,
    stop_words: Collection[str],
    hot: HotKeys | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Build message store rows by cleaning each message and joining its id's latest categories.

    ``numbered`` adds ``row_index``, the row's position among all messages. It is cheapest to
    compute here, before the labels and cleaned text widen the rows.
    """
    df = messages
    key_cols = ["msg_seq", "id"]
    key_sample = None
    if numbered:
        # Reuse one sample for both the range partition boundaries and hot key detection.
        key_sample = materialize(sample_keys(messages, *key_cols))
        df, _ = add_row_index(messages, "msg_seq", evenly=True, sample=key_sample)
        key_cols.append("row_index")
    cleaned_df = add_cleaned_message(
        drop_null_messages(repartition_if_needed(df, "msg_seq", scan=messages)),
        stop_words,
    )
    hot = find_hot_keys(messages, "id", key_sample) if hot is None else hot
    joined_df = lookup_join(
        cleaned_df, latest_categories(categories), "id", salt_by="msg_seq", hot=hot
    )
    return _select_store_columns(
        joined_df, key_cols, parse_labels_strict(col("categories"))
    )


def consolidate_records(
    messages: DataFrame,
    categories: DataFrame,
    labels: Sequence[str],
    stop_words: Collection[str],
) -> DataFrame:
    """Build message store rows from CSV records, joined on their position within the upload.

    Labels are parsed with ``parse_labels_loose``. A message whose category record is missing or
    invalid gets no labels.
    """
    join_keys = ["upload_id", "record_no"]
    valid_categories = categories.filter("ok").select(
        *join_keys,
        "categories",
        parse_labels_loose(col("categories"), labels).alias("labels"),
    )
    cleaned_df = add_cleaned_message(drop_null_messages(messages), stop_words)
    joined_df = cleaned_df.join(force_shuffle_join(valid_categories), join_keys, "left")
    return _select_store_columns(
        joined_df, ["msg_seq", *join_keys], coalesce("labels", label_array())
    )


def join_by_position(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Full outer join on row position in load order, padding the shorter table with nulls."""
    left, _ = add_row_index(messages, "msg_seq")
    right, _ = add_row_index(categories, "cat_seq")
    left = left.select("row_index", "msg_seq", col("id").alias("message_id"), "message")
    right = right.select(
        "row_index", "cat_seq", col("id").alias("category_id"), "categories"
    )
    return left.join(right, "row_index", "full")


def audit_pairing(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare the positional join with a join on id.

    For each id match outcome, return the number of pairs, the first row index and the number of
    messages whose categories would change if they were joined on id.
    """
    categories_by_id = (
        latest_categories(categories)
        .drop("cat_seq")
        .toDF("message_id", "categories_by_id")
    )
    pairs_df = lookup_join(
        join_by_position(messages, categories),
        categories_by_id,
        "message_id",
        salt_by="row_index",
        hot=find_hot_keys(messages, "id"),
    )
    ids_match = col("message_id") == col("category_id")
    outcome = (
        when(col("cat_seq").isNull(), "message_only")
        .when(col("msg_seq").isNull(), "labels_only")
        .when(ids_match.isNull(), "null_id")
        .when(ids_match, "same_id")
        .otherwise("other_id")
    )
    categories_differ = ~col("categories").eqNullSafe(col("categories_by_id"))
    return pairs_df.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("pairs"),
        F.min("row_index").alias("first_index"),
        count_if(col("msg_seq").isNotNull() & categories_differ).alias("changed"),
    )


def compute_quality_counters(
    messages: DataFrame,
    categories: DataFrame,
    labels: Sequence[str],
    stop_words: Collection[str],
) -> DataFrame:
    """Return one row of data quality counters: the input and dropped rows of each load stage."""
    # Stemming never reduces a word to an empty string, so this check can skip it.
    is_empty_after_cleaning = col("message").isNotNull() & (
        normalize_text(col("message"), stop_words) == ""
    )
    message_stats = (
        repartition_if_needed(messages, "msg_seq")
        .select("id", "message", is_empty_after_cleaning.cast("int").alias("emptied"))
        .groupBy("id")
        .agg(
            count("*").alias("messages"),
            count("message").alias("stored"),
            F.sum("emptied").alias("emptied"),
        )
    )
    category_string = col("categories")
    latest_string = max_by(
        category_string, when(category_string.isNotNull(), col("cat_seq"))
    )
    category_stats = categories.groupBy("id").agg(
        count("*").alias("label_rows"),
        count(category_string).alias("strings"),
        when(latest_string.isNotNull(), size(parse_labels_strict(latest_string))).alias(
            "label_sum"
        ),
    )
    stored_rows = col("stored")
    label_rows = col("label_rows")
    label_sum = col("label_sum")
    return message_stats.join(category_stats, "id", "full").agg(
        _sum_or_zero(col("messages")).alias("message_rows"),
        _sum_or_zero(label_rows).alias("category_rows"),
        _sum_or_zero(col("messages") - stored_rows).alias("null_messages"),
        _sum_or_zero(stored_rows).alias("stored_rows"),
        _sum_or_zero(label_rows - col("strings")).alias("null_categories"),
        _sum_or_zero(when(col("messages").isNull(), label_rows)).alias(
            "orphan_categories"
        ),
        _sum_or_zero(when(label_sum.isNull(), stored_rows)).alias("unmatched_rows"),
        _sum_or_zero(col("emptied")).alias("empty_cleaned"),
        _sum_or_zero(when(label_sum > 0, 0).otherwise(stored_rows)).alias(
            "unlabelled_rows"
        ),
        _sum_or_zero(when(label_sum > 0, stored_rows)).alias("training_rows"),
        lit(len(labels)).cast("bigint").alias("label_columns"),
    )


def _select_store_columns(
    joined_df: DataFrame, key_cols: Sequence[str], labels: Column
) -> DataFrame:
    return joined_df.withColumn("labels", labels).select(
        *key_cols,
        "message",
        "original",
        "genre",
        "categories",
        "labels",
        size("labels").alias("label_sum"),
        "cleaned_message",
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
