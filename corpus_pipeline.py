"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, line deduplication, near-duplicate removal, PII masking and
sequence packing, in that order. Each stage takes a session, the output of the previous stage, and
the input table directory. All but the last return only the columns of ``documents``.
See the operators' docstrings for how nulls, empty texts and duplicate rows are handled. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aidsift.cluster import new_scratch_dir
from aidsift.llm.corpus import read_table
from aidsift.llm.jaccard_join import drop_similar_documents
from aidsift.llm.line_dedup import remove_repeated_lines
from aidsift.llm.packing import pack_documents
from aidsift.llm.pii import mask_pii
from aidsift.llm.quality import score_quality
from aidsift.llm.queries import load_multilingual_tokenizer

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _select_document_columns(
        score_quality(_select_document_columns(docs)).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents. Rows left with empty text are kept."""
    return _recompute_n_chars(remove_repeated_lines(_select_document_columns(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_similar_documents(_select_document_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers and secrets with placeholders. Keep all rows."""
    return _recompute_n_chars(mask_pii(_select_document_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a training sequence. Empty texts get no sequence."""
    return pack_documents(
        docs.withColumn("n_tokens", load_multilingual_tokenizer(spark).count("text"))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{stage_name}.parquet")
        docs = read_table(spark, scratch_dir, stage_name)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", length("text").cast("bigint"))
    )
