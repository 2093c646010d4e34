"""Vocabulary fitting and sparse feature vectors.

A vector is an array of ``(index, value)`` structs sorted by index: the message's vocabulary terms,
L2-normalized and weighted, followed by the weighted starting-verb flag.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    struct,
    transform,
)

from aidsift.cluster import materialize
from aidsift.functions.arrow_lists import build_struct_lists, lookup_indices
from aidsift.functions.term_counts import count_terms_in_batch
from aidsift.operators.joins import lookup_join, force_shuffle_join
from aidsift.operators.ordering import add_row_index_by_name
from aidsift.operators.words import count_terms
from aidsift.sources.store import replace_table

# Vocabularies up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_TERMS = 500_000

VECTOR_TYPE = "array<struct<index:int,value:double>>"
_VOCABULARY_SCHEMA = (
    "term string, term_index int, total_count bigint, doc_count bigint, idf double"
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for term selection and feature weighting."""

    max_ngram: int = 2
    max_df_percent: int = 100
    max_terms: int | None = 5000
    use_idf: bool = False
    text_weight: float = 0.5
    verb_weight: float = 1.0


def term_statistics(
    df: DataFrame, max_ngram: int = 2, allowed_tokens: pa.Array | None = None
) -> DataFrame:
    """Compute each term's corpus frequency (``total_count``) and document frequency (``doc_count``).

    If ``allowed_tokens`` is given, only terms made up of those tokens are included.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_terms_in_batch(batch["tokens"], max_ngram, allowed_tokens)
            totals = np.bincount(counts.term, counts.count).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": counts.terms,
                    "total_count": totals,
                    "doc_count": np.bincount(counts.term),
                }
            )

    batch_counts_df = df.select("tokens").mapInArrow(
        count_batches, "term string, total_count bigint, doc_count bigint"
    )
    return batch_counts_df.groupBy("term").sum().toDF(*batch_counts_df.columns)


def compute_candidate_statistics(
    df: DataFrame, settings: FeatureSettings
) -> tuple[DataFrame, int]:
    """Return ``term_statistics`` for every term ``select_terms`` could keep, and the row count.

    If ``max_terms`` tokens occur at least n times, no rarer term is selected, and a bigram is never
    more frequent than either of its tokens. The pass that counts rows therefore also counts tokens,
    so the unbounded long tail of bigrams with a rare token can be pruned before aggregation.
    """
    if (
        settings.max_ngram == 1
        or settings.max_terms is None
        or settings.max_df_percent < 100
    ):
        return term_statistics(df, settings.max_ngram), df.count()
    # Each row is counted once, under its first token, or under null if it has no tokens.
    token_counts_df = materialize(
        df.selectExpr("posexplode_outer(tokens) AS (place, token)")
        .groupBy("token")
        .agg(
            count("token").alias("total_count"),
            expr("count_if(nvl(place, 0) = 0) AS rows"),
        )
    )
    min_count = _count_at_rank(token_counts_df, settings.max_terms)
    stats_df = term_statistics(
        df, settings.max_ngram, _candidate_tokens(token_counts_df, min_count)
    )
    row_count = token_counts_df.agg(F.sum("rows")).first()[0] or 0
    return stats_df.filter(col("total_count") >= min_count), row_count


def select_terms(
    stats_df: DataFrame, row_count: int, settings: FeatureSettings
) -> DataFrame:
    """Select the most frequent terms within ``max_df_percent`` and index them alphabetically."""
    selected_df = stats_df.filter(~exceeds_max_df(row_count, settings.max_df_percent))
    if settings.max_terms is None:
        indexed_df, _ = add_row_index_by_name(selected_df, "term")
    else:
        selected_df = selected_df.orderBy(desc("total_count"), "term").limit(
            settings.max_terms
        )
        indexed_df = selected_df.selectExpr(
            "*", "row_number() OVER (ORDER BY term) - 1 AS row_index"
        )
    return indexed_df.selectExpr(
        "term",
        "int(row_index) AS term_index",
        "total_count",
        "doc_count",
        f"ln({1 + row_count} / (1 + doc_count)) + 1 AS idf",
    )


def exceeds_max_df(row_count: int, max_df_percent: int) -> Column:
    """Return a predicate for terms that occur in more than ``max_df_percent`` percent of rows."""
    return expr(f"doc_count * 100 > {row_count * max_df_percent}")


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary, stored as a table of ``term``, ``term_index``, counts and ``idf``.

    ``size`` is the number of terms, which is also the index of the verb flag. ``local_copy`` is a
    driver-side copy of the table sorted by index, or ``None`` if it is too large to broadcast.
    """

    table: DataFrame
    size: int
    local_copy: pa.Table | None

    @classmethod
    def of(
        cls, terms_df: DataFrame, broadcast_limit: int = MAX_BROADCAST_TERMS
    ) -> "Vocabulary":
        """Build a vocabulary by materializing the output of ``select_terms``."""
        local_table = (
            terms_df.limit(broadcast_limit + 1).toArrow().sort_by("term_index")
        )
        if len(local_table) <= broadcast_limit:
            return cls(
                terms_df.sparkSession.createDataFrame(local_table),
                len(local_table),
                local_table,
            )
        materialized_df = materialize(terms_df)
        return cls(materialized_df, materialized_df.count(), None)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
        row_count: int | None = None,
    ) -> "Vocabulary":
        """Fit on the ``tokens`` column. Passing ``row_count`` avoids an extra scan of the data."""
        if row_count is None:
            stats_df, row_count = compute_candidate_statistics(df, settings)
        else:
            stats_df = term_statistics(df, settings.max_ngram)
        return cls.of(select_terms(stats_df, row_count, settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a saved vocabulary."""
        return cls.of(spark.read.schema(_VOCABULARY_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the vocabulary as a Parquet table."""
        replace_table(self.table, path)

    def vectorize(
        self, df: DataFrame, key: str, settings: FeatureSettings = FeatureSettings()
    ) -> DataFrame:
        """Add ``features`` to rows that have ``tokens``, a ``verb_flag`` and a unique ``key``."""
        if self.local_copy is None:
            return self._vectorize_by_join(df, key, settings)
        return df.withColumn(
            "features", _build_feature_column(self.local_copy, settings)
        )

    def term_weights(self, df: DataFrame, key: str, use_idf: bool) -> DataFrame:
        """Return one row per ``key`` and vocabulary ``term``, with ``idf`` and L2-normalized ``weight``."""
        settings = FeatureSettings(use_idf=use_idf, text_weight=1.0)
        vectors_df = self.vectorize(df.withColumn("verb_flag", lit(0.0)), key, settings)
        entries_df = vectors_df.selectExpr(
            key, "inline_outer(features) AS (term_index, weight)"
        )
        if self.local_copy is None:
            joined_df = lookup_join(
                entries_df, self.table, "term_index", salt_by=key, how="inner"
            )
        else:
            joined_df = entries_df.join(broadcast(self.table), "term_index")
        return joined_df.select(key, "term", "idf", "weight")

    def _vectorize_by_join(
        self, df: DataFrame, key: str, settings: FeatureSettings
    ) -> DataFrame:
        term_counts_df = count_terms(df, key, max_ngram=settings.max_ngram)
        vectors_df = (
            lookup_join(term_counts_df, self.table, "term", salt_by=key, how="inner")
            .withColumn(
                "value", col("term_count") * (col("idf") if settings.use_idf else 1.0)
            )
            .groupBy(key)
            .agg(expr("sort_array(collect_list(struct(term_index, value))) AS entries"))
            .selectExpr(
                "*",
                "sqrt(aggregate(entries.value, 0d, (sum, v) -> sum + v * v)) AS norm",
            )
        )

        def normalize_entry(entry: Column) -> Column:
            return struct(
                entry.term_index, settings.text_weight * (entry.value / col("norm"))
            )

        text_features = coalesce(transform("entries", normalize_entry), array()).cast(
            VECTOR_TYPE
        )
        verb_feature = array(
            struct(lit(self.size), col("verb_flag") * settings.verb_weight)
        )
        return (
            df.join(force_shuffle_join(vectors_df), key, "left")
            .withColumn(
                "features", concat(text_features, verb_feature.cast(VECTOR_TYPE))
            )
            .drop("entries", "norm")
        )


def _count_at_rank(token_counts_df: DataFrame, rank: int) -> int:
    """Return the ``total_count`` of the ``rank``-th most frequent token, or 0 if there is none."""
    histogram = (
        token_counts_df.groupBy("total_count")
        .count()
        .orderBy(desc("total_count"))
        .take(rank)
    )
    max_ranks = accumulate(row["count"] for row in histogram)
    return next(
        (
            row.total_count
            for row, max_rank in zip(histogram, max_ranks)
            if max_rank >= rank
        ),
        0,
    )


def _candidate_tokens(token_counts_df: DataFrame, min_count: int) -> pa.Array | None:
    """Return the tokens that can appear in a term with at least ``min_count`` occurrences.

    Returns ``None`` if every token qualifies or there are too many to broadcast.
    """
    if min_count <= 1:
        return None
    # A multi-word lemma such as "hand soap" is the same term as that bigram, so their counts add up.
    candidates_df = token_counts_df.filter(
        f"total_count >= {min_count} OR contains(token, ' ')"
    )
    expanded_df = candidates_df.selectExpr(
        "explode(array_union(array(token), split(token, ' ')))"
    )
    rows = expanded_df.take(MAX_BROADCAST_TERMS + 1)
    return (
        pa.array([row[0] for row in rows]) if len(rows) <= MAX_BROADCAST_TERMS else None
    )


def _build_feature_column(vocabulary: pa.Table, settings: FeatureSettings) -> Column:
    terms = vocabulary["term"].combine_chunks()
    idf_weights = (
        vocabulary["idf"].to_numpy() if settings.use_idf else np.ones(len(terms))
    )

    def vectorize(tokens: pa.Array, verb_flag: pa.Array) -> pa.Array:
        counts = count_terms_in_batch(tokens, settings.max_ngram)
        all_rows = np.arange(len(tokens))
        index = lookup_indices(counts.terms, terms)[counts.term]
        in_vocab = np.flatnonzero(index >= 0)
        in_vocab = in_vocab[
            np.argsort(counts.row[in_vocab] * len(terms) + index[in_vocab])
        ]
        row, index = counts.row[in_vocab], index[in_vocab]
        value = counts.count[in_vocab] * idf_weights[index]
        value = settings.text_weight * (
            value / np.sqrt(np.bincount(row, value * value))[row]
        )
        row_ends = np.searchsorted(row, all_rows, side="right")
        return build_struct_lists(
            np.insert(row, row_ends, all_rows),
            len(tokens),
            index=np.insert(index, row_ends, len(terms)),
            value=np.insert(
                value, row_ends, verb_flag.to_numpy() * settings.verb_weight
            ),
        )

    return arrow_udf(vectorize, VECTOR_TYPE)("tokens", "verb_flag")
