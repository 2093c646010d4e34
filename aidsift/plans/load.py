"""Load jobs: ingest messages and labels into the message store that all other jobs read."""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from aidsift.cluster import materialize, get_target_partitions
from aidsift.operators.consolidation import consolidate, consolidate_records
from aidsift.operators.joins import find_hot_keys, lookup_join, force_shuffle_join
from aidsift.operators.labels import label_names, get_labels_from_columns, widen
from aidsift.operators.ordering import add_row_index, add_running_totals
from aidsift.sources import csv_files, folders, schemas, store, uploads
from aidsift.sources.tables import read_validated_parquet

log = logging.getLogger(__name__)

# Table readers ignore files whose names start with an underscore.
REPORT_FILE = "_load_report.json"
_BYTES_PER_UPLOAD = 48


@dataclass(frozen=True)
class LoadReport:
    """Row and null-message counts before and after dropping the rows without text."""

    rows_read: int
    null_messages_read: int
    rows_stored: int
    null_messages_stored: int
    label_columns: int


def build_store(
    spark: SparkSession,
    messages_path: str,
    categories_path: str,
    table: str,
    stop_words: Collection[str],
) -> LoadReport:
    """Join labels to messages on id, clean the text and overwrite the store at ``table``."""
    messages = read_validated_parquet(spark, messages_path, schemas.MESSAGES)
    categories = read_validated_parquet(spark, categories_path, schemas.CATEGORIES)
    labels = label_names(categories)
    input_observer = _RowCountObserver(messages)
    consolidated = consolidate(
        input_observer.observed, categories, stop_words, find_hot_keys(messages, "id")
    )
    return _overwrite_store(input_observer, widen(consolidated, labels), table)


def load_csv_files(
    spark: SparkSession,
    message_files: str,
    label_files: str,
    table: str,
    stop_words: Collection[str],
) -> LoadReport:
    """Run ``load_csv_records`` on the files matching two glob patterns, paired in name order."""
    messages, labels = (
        folders.matching(spark, pattern) for pattern in (message_files, label_files)
    )
    if not messages or len(messages) != len(labels):
        raise ValueError(
            f"Need as many label files as message files, and at least one: {message_files} "
            f"matches {len(messages)} and {label_files} matches {len(labels)}."
        )
    records = (csv_files.read_records(spark, files) for files in (messages, labels))
    return load_csv_records(*records, table, stop_words)


def load_csv_records(
    message_records: DataFrame,
    label_records: DataFrame,
    table: str,
    stop_words: Collection[str],
) -> LoadReport:
    """Join raw CSV records by position, expand labels, clean the text and overwrite the store.

    Writes a CSV copy of the store to ``<table>_csv`` and bad records to ``<table>_quarantine``.
    """
    table = table.rstrip("/")
    messages = ingest_messages(message_records, f"{table}_quarantine/messages")
    categories = ingest_categories(label_records, f"{table}_quarantine/categories")
    labels = label_names(categories)
    input_observer = _RowCountObserver(_add_sequence_numbers(messages))
    wide = widen(
        consolidate_records(input_observer.observed, categories, labels, stop_words),
        labels,
    )
    report = _overwrite_store(input_observer, wide, table)
    store_df = wide.sparkSession.read.schema(wide.schema).parquet(table)
    store.write_csv(store_df.withColumnRenamed("msg_seq", "row_index"), f"{table}_csv")
    return report


def ingest_messages(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the records of message files and quarantine the bad ones."""
    parsed = uploads.parse_messages(_repartition_records(records))
    return uploads.quarantine(materialize(parsed), quarantine_path)


def ingest_categories(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the records of label files and quarantine the bad ones.

    ``invalid_items`` runs a regex on every item, so it is computed lazily rather than materialized.
    """
    parsed = uploads.parse_categories(_repartition_records(records)).drop(
        "invalid_items"
    )
    return uploads.count_invalid_items(
        uploads.quarantine(materialize(parsed), quarantine_path)
    )


def export_csv(store_df: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export of a wide store and return a DataFrame that reads it back.

    ``row_index`` replaces the id columns. It is assigned over all ``messages``, so rows dropped
    for having no text leave gaps. If the column already exists, the write needs no shuffle.
    """
    if "row_index" not in store_df.columns:
        row_indexes, _ = add_row_index(messages.select("msg_seq"), "msg_seq")
        store_df = store_df.join(force_shuffle_join(row_indexes), "msg_seq")
    export_df = store_df.select(
        "row_index", *store_df.drop("row_index", "msg_seq", "id").columns
    )
    store.write_csv(export_df, path)
    return store.read_csv(store_df.sparkSession, path, export_df.schema)


def _repartition_records(records: DataFrame) -> DataFrame:
    """Repartition by record key, so a large upload does not stay in the one task that split it."""
    return records.repartition(
        get_target_partitions(records.sparkSession), *uploads.RECORD_KEY
    )


def _add_sequence_numbers(records: DataFrame) -> DataFrame:
    """Add ``msg_seq`` from per-upload offsets. Record numbers are contiguous, so no sort is needed."""
    upload_counts = materialize(
        records.groupBy("upload_id").agg(count("*").alias("records"))
    )
    offsets = add_running_totals(upload_counts, [], "upload_id", ["records"])
    lookup_bytes = upload_counts.count() * _BYTES_PER_UPLOAD
    with_offsets = lookup_join(
        records, offsets, "upload_id", salt_by="record_no", lookup_bytes=lookup_bytes
    )
    return with_offsets.withColumn("msg_seq", expr("records_before + record_no - 1"))


class _RowCountObserver:
    """Collects row and null-message counts while a write consumes ``observed``."""

    def __init__(self, df: DataFrame):
        self._rows, self._observation = df, Observation()
        self._counts = expr("count(*) AS rows"), expr(
            "count_if(message IS NULL) AS nulls"
        )
        self.observed = df.observe(self._observation, *self._counts)

    def counts(self, was_read: bool = True) -> tuple[int, int]:
        """Return both counts. Spark may prune a branch that adds no rows; if so, compute them now."""
        metrics = (
            self._observation.get if was_read else self._rows.agg(*self._counts).first()
        )
        return metrics["rows"], metrics["nulls"]


def _overwrite_store(
    input_observer: _RowCountObserver, df: DataFrame, table: str
) -> LoadReport:
    output_observer = _RowCountObserver(df)
    store.replace_table(output_observer.observed, table)
    rows_stored, nulls_stored = output_observer.counts()
    report = LoadReport(
        *input_observer.counts(rows_stored > 0),
        rows_stored,
        nulls_stored,
        len(get_labels_from_columns(df)),
    )
    log.info("%s", report)
    folders.write_json(df.sparkSession, f"{table}/{REPORT_FILE}", asdict(report))
    return report
