"""Queries that ingest CSV uploads, join messages to labels and build the message store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aidsift.cluster import resolve_output_dir
from aidsift.functions.label_sets import multi_hot_encode
from aidsift.operators import consolidation
from aidsift.operators.labels import multi_hot_to_array, label_names, widen
from aidsift.plans import load
from aidsift.plans.classify import fetch_rows
from aidsift.plans.train import read_training_set
from aidsift.queries import inputs
from aidsift.sources.dictionaries import load_stop_words
from aidsift.sources.tables import Tables

# Row indexes of the stored messages used as examples.
SAMPLE_INDEXES = (25790, 13201, 23110)

_CONTENT_COLUMNS = (
    "message",
    "original",
    "genre",
    "categories",
    "labels",
    "label_sum",
    "cleaned_message",
)


def read_messages_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the uploaded message files into typed records, flagging and quarantining bad ones."""
    records_df = inputs.read_upload_records(Tables(spark, data_dir), "messages_csv")
    return load.ingest_messages(
        records_df, resolve_output_dir(spark, "quarantine", output)
    )


def read_categories_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the uploaded label files into typed records, each with a count of invalid items."""
    records_df = inputs.read_upload_records(Tables(spark, data_dir), "categories_csv")
    return load.ingest_categories(
        records_df, resolve_output_dir(spark, "quarantine", output)
    )


def etl_csv_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploads into a store, joining records by position, and read it back."""
    store_path = inputs.materialize_csv_store(Tables(spark, data_dir), output)
    return multi_hot_to_array(spark.read.parquet(store_path)).select(
        "upload_id", "record_no", *_CONTENT_COLUMNS
    )


def build_message_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the store, joining messages to the latest labels per id, and read it back."""
    store_path = inputs.materialize_store(Tables(spark, data_dir), output)
    return multi_hot_to_array(spark.read.parquet(store_path)).select(
        "msg_seq", "id", *_CONTENT_COLUMNS
    )


def export_store_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the store's rows as CSV with a row index, and read the export back."""
    tables = Tables(spark, data_dir)
    consolidated_df = consolidation.consolidate(
        tables.messages, tables.categories, load_stop_words(tables), numbered=True
    )
    wide_df = widen(consolidated_df, label_names(tables.categories))
    exported_df = load.export_csv(
        wide_df, tables.messages, resolve_output_dir(spark, "export", output)
    )
    return exported_df.select(
        "row_index", *(name for name in _CONTENT_COLUMNS if name != "labels")
    )


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and multi-hot vector ``y`` of each labelled message in the store."""
    training_set = read_training_set(
        spark, inputs.materialize_store(Tables(spark, data_dir))
    )
    label_vector = multi_hot_encode(col("labels"), training_set.labels).alias("y")
    return training_set.rows.select("msg_seq", "cleaned_message", label_vector)


def stored_rows_by_index(
    spark: SparkSession, data_dir: str, indexes: tuple[int, ...] = SAMPLE_INDEXES
) -> DataFrame:
    """Return the messages at the given row indexes, numbering non-null messages in load order."""
    return fetch_rows(
        consolidation.drop_null_messages(Tables(spark, data_dir).messages), indexes
    )


def pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the message file and the label file by row position."""
    tables = Tables(spark, data_dir)
    return consolidation.join_by_position(tables.messages, tables.categories)


def pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file alignment and how often joining by position and by id gives different labels."""
    tables = Tables(spark, data_dir)
    return consolidation.audit_pairing(tables.messages, tables.categories)


def etl_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of input and dropped record counts for each ETL stage."""
    tables = Tables(spark, data_dir)
    labels = label_names(tables.categories)
    stop_words = load_stop_words(tables)
    return consolidation.compute_quality_counters(
        tables.messages, tables.categories, labels, stop_words
    )
