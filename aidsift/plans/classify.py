"""Classification jobs: apply a saved model to new or stored messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, inline

from aidsift.functions.expressions import constant_array
from aidsift.functions.label_sets import label_array
from aidsift.models.classifier import Classifier
from aidsift.operators.consolidation import deduplicate_inbox
from aidsift.operators.labels import multi_hot_to_array, get_labels_from_columns, widen
from aidsift.operators.ordering import get_keys_at_indexes
from aidsift.plans.translate import translate_and_classify
from aidsift.sources import schemas, store
from aidsift.sources.tables import read_validated_parquet


def classify_inbox(
    spark: SparkSession,
    model_folder: str,
    inbox_path: str,
    table: str,
    pairs_path: str | None = None,
) -> None:
    """Overwrite ``table`` with the deduplicated inbox messages and a 0/1 column per label.

    If ``pairs_path`` points to a table of translation pairs, foreign messages are translated first.
    """
    classifier = Classifier.load(spark, model_folder)
    messages = deduplicate_inbox(
        read_validated_parquet(spark, inbox_path, schemas.INBOX)
    )
    if pairs_path is None:
        results = classifier.classify(messages, "inbox_id")
    else:
        pairs = read_validated_parquet(spark, pairs_path, schemas.TRANSLATION_PAIRS)
        results = translate_and_classify(classifier, messages, "inbox_id", pairs)
    store.replace_table(widen(results, classifier.labels, "flagged"), table)


def read_results(spark: SparkSession, table: str) -> DataFrame:
    """Read the ``classify_inbox`` output with sorted ``flagged`` and ``unflagged`` label arrays."""
    wide = spark.read.parquet(table)
    unflagged = array_except(label_array(get_labels_from_columns(wide)), "flagged")
    return multi_hot_to_array(wide, "flagged").withColumn("unflagged", unflagged)


def classify_texts(
    spark: SparkSession, model_folder: str, texts: Sequence[str]
) -> DataFrame:
    """Classify a few ad hoc texts to try out a model."""
    messages = spark.createDataFrame(
        list(enumerate(texts)), "text_no bigint, message string"
    )
    return Classifier.load(spark, model_folder).classify(messages, "text_no")


def classify_stored_rows(
    spark: SparkSession, model_folder: str, table: str, indexes: Sequence[int]
) -> DataFrame:
    """Classify the stored messages at the given row indexes, using only their raw text."""
    samples = fetch_rows(
        spark.read.parquet(table).select("msg_seq", "message"), indexes
    )
    return Classifier.load(spark, model_folder).classify(samples, "requested_index")


def fetch_rows(store_df: DataFrame, indexes: Sequence[int]) -> DataFrame:
    """Return the rows at the given 0-based indexes in ``msg_seq`` order, wrapping around at the end.

    The keys are resolved first, so the other columns are read only for those keys.
    """
    keys_by_index = get_keys_at_indexes(store_df, "msg_seq", indexes)
    requests = constant_array(
        (
            {"requested_index": i, "row_index": row_index, "key": key}
            for i, (row_index, key) in keys_by_index.items()
        ),
        "struct<requested_index:bigint,row_index:bigint,key:bigint>",
    )
    return (
        store_df.filter(col("msg_seq").isin([key for _, key in keys_by_index.values()]))
        .select(inline(requests), "*")
        .filter("key = msg_seq")
        .drop("key")
    )
