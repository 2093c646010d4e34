"""Classify messages in any language with the English model and measure the gain from translation."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aidsift.functions.label_sets import parse_labels_strict
from aidsift.models.classifier import Classifier
from aidsift.operators.evaluation import micro_average
from aidsift.operators.translation import add_english_translation
from aidsift.sources import schemas
from aidsift.sources.folders import write_json
from aidsift.sources.store import replace_table
from aidsift.sources.tables import read_validated_parquet

log = logging.getLogger(__name__)

REPORT_FILE = "_translation_report.json"


@dataclass(frozen=True)
class TranslationGain:
    """Micro F1 on the hand-labelled foreign messages, with and without translation."""

    labelled_foreign_rows: int
    f1_translated: float
    f1_untranslated: float


def classify_translated(
    spark: SparkSession,
    messages_path: str,
    pairs_path: str,
    model_folder: str,
    table: str,
) -> TranslationGain:
    """Overwrite ``table`` with the field messages, their English text and their predicted labels.

    The messages' ground truth labels are used only for evaluation, never for training.
    """
    classifier = Classifier.load(spark, model_folder)
    messages = read_validated_parquet(spark, messages_path, schemas.FIELD_MESSAGES)
    messages = messages.withColumn(
        "actual", parse_labels_strict(col("categories"))
    ).drop("categories")
    pairs = read_validated_parquet(spark, pairs_path, schemas.TRANSLATION_PAIRS)
    results = replace_table(
        translate_and_classify(classifier, messages, "msg_seq", pairs), table
    )

    labelled_foreign = results.filter("is_foreign AND size(actual) > 0")
    baseline = classifier.classify(
        labelled_foreign.select("msg_seq", "message", "actual"), "msg_seq"
    )
    translated_metrics, untranslated_metrics = (
        micro_average(df.withColumnRenamed("flagged", "predicted")).first()
        for df in (labelled_foreign, baseline)
    )
    gain = TranslationGain(
        translated_metrics.calls, translated_metrics.f1, untranslated_metrics.f1
    )
    log.info("%s", gain)
    write_json(spark, f"{table}/{REPORT_FILE}", asdict(gain))
    return gain


def translate_and_classify(
    classifier: Classifier, messages: DataFrame, key: str, pairs: DataFrame
) -> DataFrame:
    """Add each message's ``english`` translation and run ``Classifier.classify`` on it."""
    translated = add_english_translation(messages, key, pairs).withColumnRenamed(
        "message", "as_sent"
    )
    results = classifier.classify(translated.withColumn("message", col("english")), key)
    return results.drop("message").withColumnRenamed("as_sent", "message")
