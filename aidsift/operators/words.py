"""Exact and approximate word and term counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.functions import tokens
from aidsift.functions.expressions import make_constant_lookup
from aidsift.functions.label_sets import column_name, label_array
from aidsift.functions.stemming import stem_words
from aidsift.functions.term_counts import term_counts
from aidsift.operators.joins import lookup_join, force_shuffle_join
from aidsift.operators.labels import widen
from aidsift.operators.ordering import top_n_per_group

WORD_CLOUD_SIZE = 200
WHOLE_CORPUS = "*"

# 2^14 registers give a standard error of 0.8%, and small sets are counted almost exactly.
_DISTINCT_SKETCH_BITS = 14
# Merge sketches in groups of this size, so that no task has to merge one from every partition.
_SKETCHES_PER_MERGE = 256


def count_words(
    df: DataFrame, text: Column | str, *group_cols: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each space-separated ``word`` in ``text``.

    Each 0/1 column in ``flags`` is summed to give the occurrences in the rows where it is set.
    """
    exploded = df.select(*group_cols, *flags, explode(tokens.words(text)).alias("word"))
    flag_sums = (F.sum(flag).alias(flag) for flag in flags)
    return exploded.groupBy(*group_cols, "word").agg(
        count("*").alias("occurrences"), *flag_sums
    )


def count_words_by_label(
    df: DataFrame, text: Column | str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per ``label``.

    If ``labels`` lists every label in the data, each task shuffles a word once, with a count per
    label, rather than once for each label. See ``dense_label_names`` for when that is cheaper.
    """
    if not labels:
        return count_words(df.withColumn("label", explode("labels")), text, "label")
    wide = widen(df.filter(F.size("labels") > 0), labels)
    counts = count_words(wide, text, flags=[column_name(label) for label in labels])
    label_cols = [col(column_name(label)).alias(label) for label in labels]
    return (
        counts.unpivot("word", label_cols, "label", "occurrences")
        .filter("occurrences > 0")
        .select("label", "word", "occurrences")
    )


def filter_words_with_letters(counts: DataFrame) -> DataFrame:
    """Drop bare numbers and punctuation, which are not useful in a word cloud."""
    return counts.filter("word RLIKE '[a-z]'")


def add_stems(counts: DataFrame) -> DataFrame:
    """Add each counted word's ``stem``; a word is stemmed once for the whole corpus."""
    return counts.select("word", stem_words(col("word")).alias("stem"), "occurrences")


def top_words(
    counts: DataFrame, *group_cols: str, size: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words with their rank, breaking ties by code point order."""
    return top_n_per_group(
        counts, group_cols, [desc("occurrences"), "word"], size, "word_rank"
    )


def tag_sentences(
    df: DataFrame, key: str, lemmas: Mapping[str, str], tags: Mapping[str, str]
) -> DataFrame:
    """Return one row per sentence of ``cleaned_message``, with its first token and its POS tag."""
    lookup_lemma = make_constant_lookup(lemmas, "string")
    lookup_tag = make_constant_lookup(tags, "string")
    return (
        _explode_sentences(df, key)
        .withColumn("first_token", coalesce(lookup_lemma(col("word")), "word"))
        .withColumn("tag", lookup_tag(col("first_token")))
        .drop("word")
    )


def tag_sentences_by_join(
    df: DataFrame, key: str, lemmas: DataFrame, tags: DataFrame
) -> DataFrame:
    """Tag sentences like ``tag_sentences``, using joins to support dictionaries of any size."""
    sentences = materialize(_explode_sentences(df, key))
    lemmatized = lookup_join(sentences, lemmas, "word", salt_by=key)
    lemmatized = materialize(lemmatized.withColumn("word", coalesce("lemma", "word")))
    tagged = lookup_join(lemmatized, tags, "word", salt_by=key)
    return tagged.selectExpr(
        key, "sentence_no", "sentence", "word AS first_token", "tag"
    )


def tokenize_by_join(df: DataFrame, key: str, lemmas: DataFrame) -> DataFrame:
    """Add the ``tokens`` of ``cleaned_message``, lemmatized with a dictionary table of any size.

    Only a message's distinct tokens are looked up, and only the matches are joined back to it.
    """
    df = materialize(
        df.withColumn("tokens", tokens.extract_raw_tokens(col("cleaned_message")))
    )
    distinct_tokens = df.select(key, explode(array_distinct("tokens")).alias("word"))
    lemma_maps = (
        lookup_join(distinct_tokens, lemmas, "word", salt_by=key, how="inner")
        .groupBy(key)
        .agg(expr("map_from_entries(collect_list(struct(word, lemma))) AS lemma_of"))
    )
    lemmatized = transform(
        "tokens", lambda token: coalesce(col("lemma_of")[token], token)
    )
    return (
        df.join(force_shuffle_join(lemma_maps), key, "left")
        .withColumn("tokens", lemmatized)
        .drop("lemma_of")
    )


def count_terms(df: DataFrame, *key_cols: str, max_ngram: int = 2) -> DataFrame:
    """Count terms in ``tokens`` without a shuffle, giving one row per input row and distinct term."""
    return df.select(*key_cols, inline(term_counts("tokens", max_ngram)))


def estimate_frequent_terms(
    df: DataFrame, min_share: float = 5e-4, tolerance: float = 1e-4
) -> DataFrame:
    """Find the terms with at least ``min_share`` of all occurrences, using fixed-size sketches.

    The count error is less than ``tolerance`` of all occurrences, and terms within that margin
    below ``min_share`` may also be reported. Only sketches are shuffled.
    """
    # The error of a sketch with n counters is at most 3.5 / n of the total: half the tolerance here.
    num_counters = int(7 / tolerance)
    cutoff = min_share - tolerance / 2
    sketches = (
        _explode_tokens_and_bigrams(df)
        .selectExpr("explode(array(token, pair)) AS term")
        .dropna()
        .withColumn("merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(
            expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input produces no rows rather than an error.
    merged = sketches.groupBy(lit(WHOLE_CORPUS)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_terms = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (min_share - tolerance)) + 1})"
    )
    return (
        merged.select("total", inline(top_terms))
        .filter(col("count") >= col("total") * cutoff)
        .select(col("item").alias("term"), col("count").alias("estimate"))
    )


def estimate_distinct_terms(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct terms, overall and per label.

    ``df`` must have ``labels`` and ``tokens``. Returns one estimate for unigrams alone and one for
    unigrams and bigrams together.
    """
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        label_array(labels), label_array()
    )
    hashed = _explode_tokens_and_bigrams(
        df.select("labels", "tokens").union(placeholder_row)
    ).select(
        array_append("labels", WHOLE_CORPUS).alias("scopes"),
        _hash_or_null("token"),
        _hash_or_null("pair"),
    )
    sketches = (
        hashed.withColumn("scope", explode("scopes"))
        .groupBy("scope")
        .agg(
            hll_sketch_agg("token", _DISTINCT_SKETCH_BITS).alias("tokens"),
            hll_sketch_agg("pair", _DISTINCT_SKETCH_BITS).alias("pairs"),
        )
    )
    estimates = create_map(
        lit(1),
        hll_sketch_estimate("tokens"),
        lit(2),
        hll_sketch_estimate(hll_union("tokens", "pairs")),
    )
    return sketches.select(
        "scope", explode(estimates).alias("max_ngram", "distinct_terms")
    )


def _explode_sentences(df: DataFrame, key: str) -> DataFrame:
    """Return one numbered row per sentence, with its first raw token as ``word``."""
    exploded = posexplode(tokens.split_sentences(col("cleaned_message"))).alias(
        "at", "sentence"
    )
    first_token = tokens.first_token(col("sentence")).alias("word")
    sentences = df.select(key, exploded)
    return sentences.select(
        key, (col("at") + 1).alias("sentence_no"), "sentence", first_token
    )


def _explode_tokens_and_bigrams(df: DataFrame) -> DataFrame:
    """Return one row per ``token``, with the bigram it starts as ``pair``; either is null if absent."""
    exploded = df.selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
    return exploded.selectExpr(
        "*", "concat(token, ' ', get(tokens, place + 1)) AS pair"
    )


def _hash_or_null(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), xxhash64(col_name)).alias(col_name)
