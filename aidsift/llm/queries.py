"""Queries that run each corpus operator with production settings on a full table in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from aidsift.llm.bpe import BytePairTokenizer, read_ranks
from aidsift.llm.corpus import read_table
from aidsift.llm.embedding_dedup import cluster_similar_vectors
from aidsift.llm.jaccard_join import cluster_similar_documents
from aidsift.llm.language_model import LanguageModel
from aidsift.llm.line_dedup import remove_repeated_lines
from aidsift.llm.packing import pack_documents
from aidsift.llm.pii import find_pii
from aidsift.llm.quality import score_quality
from aidsift.llm.substring_dedup import remove_repeated_passages

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer from the rank file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return BytePairTokenizer(spark, read_ranks(path))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line count, dropped duplicate count and deduplicated text hash."""
    deduped_df = remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text counts, filter flags and quality probability."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(docs, keep_text=False)
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster (Jaccard >= 0.8)."""
    return cluster_similar_documents(read_table(spark, sf_dir, "documents"))


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex match counts and hash, plus all regex and model spans."""
    pii_df = find_pii(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    pattern_spans = F.filter("spans", lambda span: ~span.by_model)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(_format_spans(pattern_spans)).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents by BPE token count and return each piece's training sequence and offset."""
    docs = read_table(spark, sf_dir, "documents")
    return pack_documents(
        docs.withColumn("n_tokens", load_multilingual_tokenizer(spark).count("text"))
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of 0.95, its cluster and a keep flag."""
    return cluster_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, and the removed spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduped_df = remove_repeated_passages(docs)
    return deduped_df.select(
        "doc_id", "n_repeated_words", "n_removed_words", "removed", "text"
    )


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    round_trip = load_multilingual_tokenizer(spark).round_trip("text")
    tokenized_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", round_trip.alias("trip")
    )
    return tokenized_df.select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("trip.ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("trip.decoded").alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
