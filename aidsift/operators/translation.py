"""Translate foreign messages so that the English classifier can process them.

Everything is learned from pairs of an ``original`` and its human ``translation``. Text that the
pairs give no evidence for is left unchanged. The language profile, translation memory and glossary
grow with the pairs, so all three are DataFrames. They are joined, unless the vocabulary is small
enough to broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

from aidsift.cluster import materialize, repartition_if_needed
from aidsift.functions.arrow_lists import get_parent_indices
from aidsift.operators.consolidation import drop_null_messages
from aidsift.operators.joins import find_hot_keys, lookup_join, force_shuffle_join

# Search for a word's translation within this many positions of its proportional target position.
MAX_ALIGNMENT_DISTANCE = 3

# A gloss must co-occur with at least this share of a word's occurrences, and the Poisson
# log-likelihood ratio of the observed against the expected count must reach this score.
MIN_ALIGNMENT_SHARE = 0.4
MIN_ASSOCIATION_SCORE = 8.0

# Vocabularies up to this size are broadcast to every task; larger ones are joined.
MAX_BROADCAST_WORDS = 500_000

# Score penalty per position of offset, so the nearest wins among glosses that always co-occur.
_POSITION_PENALTY = 0.1

# Senders often omit accents, so accents are stripped before words are compared.
_ACCENTED = "àáâãäçèéêëìíîïñòóôõöùúûü"
_PLAIN = "aaaaaceeeeiiiinooooouuuu"


def translate_foreign(messages: DataFrame) -> DataFrame:
    """Translate the non-null stored messages, using their own originals as training pairs."""
    pairs = messages.selectExpr("original", "message AS translation")
    texts = drop_null_messages(messages).select("msg_seq", "message")
    translated = add_english_translation(
        repartition_if_needed(texts, "msg_seq"), "msg_seq", pairs
    )
    return translated.select("msg_seq", "is_foreign", "method", "english")


def add_english_translation(
    messages: DataFrame, key: str, pairs: DataFrame
) -> DataFrame:
    """Add ``is_foreign``, ``english`` and the translation ``method``; null is treated as empty.

    * ``none``: the message is already in English.
    * ``memory``: the same words were translated before; their most common translation is used.
    * ``glossary``: some words were translated individually.
    * ``untranslated``: the message is foreign and has no match, so it needs a human translator.
    """
    tokenized_pairs = tokenize_pairs(pairs)
    texts = materialize(messages.withColumn("words", _words("message")))
    vocabulary = build_language_profile(tokenized_pairs).join(
        force_shuffle_join(learn_glossary(tokenized_pairs)), "word", "left"
    )
    glossed = _add_gloss_columns(texts, key, materialize(vocabulary))
    glossed = glossed.withColumn("is_foreign", expr("(foreignness > 0) <=> true"))
    normalized_text = array_join("words", " ")
    with_memory = lookup_join(
        glossed.withColumn("wording", when(col("is_foreign"), normalized_text)),
        build_translation_memory(tokenized_pairs),
        "wording",
        salt_by=key,
        hot=find_hot_keys(texts.withColumn("wording", normalized_text), "wording"),
    )
    return with_memory.selectExpr(
        *messages.columns,
        "is_foreign",
        "CASE WHEN NOT is_foreign THEN 'none' WHEN recalled IS NOT NULL THEN 'memory'"
        " WHEN glossed IS NOT NULL THEN 'glossary' ELSE 'untranslated' END AS method",
        "coalesce(recalled, if(is_foreign, glossed, NULL), message, '') AS english",
    )


def tokenize_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate the pairs and return each ``translation`` with ``source`` and ``target`` words."""
    distinct_pairs = (
        pairs.filter("original != translation")
        .select("original", "translation")
        .distinct()
    )
    tokenized = repartition_if_needed(
        distinct_pairs, "original", "translation", scan=pairs
    ).select(
        "translation",
        _words("original").alias("source"),
        _words("translation").alias("target"),
    )
    return materialize(tokenized).filter(
        "size(source) > 0 AND size(target) > 0 AND source != target"
    )


def build_translation_memory(tokenized_pairs: DataFrame) -> DataFrame:
    """Return the most common translation of each source ``wording`` as ``recalled``."""
    counts = tokenized_pairs.groupBy(
        array_join("source", " ").alias("wording"), "translation"
    ).count()
    return counts.groupBy("wording").agg(
        expr("min_by(translation, struct(-count, translation)) AS recalled")
    )


def build_language_profile(tokenized_pairs: DataFrame) -> DataFrame:
    """Compute the naive Bayes log ``odds`` that each ``word`` comes from a source text."""
    counts = materialize(
        tokenized_pairs.selectExpr(
            "*", "posexplode(concat(source, target)) AS (place, word)"
        )
        .groupBy("word")
        .agg(
            expr("count_if(place < size(source)) + 1 AS in_sources"),
            expr("count_if(place >= size(source)) + 1 AS in_targets"),
        )
    )
    (target_source_ratio,) = counts.selectExpr(
        "sum(in_targets) / sum(in_sources)"
    ).first()
    return counts.select(
        "word", log(expr("in_sources / in_targets") * target_source_ratio).alias("odds")
    )


def learn_glossary(tokenized_pairs: DataFrame) -> DataFrame:
    """Return the best English ``gloss`` for each foreign ``word`` with a significant alignment."""
    source_words = tokenized_pairs.selectExpr(
        "*", "posexplode(source) AS (place, word)"
    )
    cooccurrences = materialize(
        source_words.selectExpr(
            "word", "target", "(place + 0.5d) * size(target) / size(source) AS aim"
        )
        .selectExpr("*", f"greatest(int(aim) - {MAX_ALIGNMENT_DISTANCE}, 0) AS skipped")
        .selectExpr(
            "*",
            f"slice(target, skipped + 1, {2 * MAX_ALIGNMENT_DISTANCE + 1}) AS nearby",
        )
        .selectExpr("*", "explode(array_distinct(nearby)) AS gloss")
        .selectExpr(
            "*", "abs(skipped + array_position(nearby, gloss) - 0.5d - aim) AS off"
        )
        .groupBy("word", "gloss")
        .agg(count("*").alias("sightings"), F.round(avg("off"), 6).alias("off"))
    )
    word_counts = source_words.groupBy("word").agg(count("*").alias("uses"))
    total_words = tokenized_pairs.agg(F.sum(size("source"))).scalar()
    gloss_counts = cooccurrences.groupBy("gloss").agg(
        F.sum("sightings").alias("anywhere")
    )

    with_word_counts = lookup_join(
        cooccurrences.filter("sightings > 1"), word_counts, "word", salt_by="gloss"
    )
    candidates = materialize(
        with_word_counts.filter(f"sightings >= {MIN_ALIGNMENT_SHARE} * uses")
    )
    score_sql = f"evidence * (1 - {_POSITION_PENALTY} * off)"
    return (
        lookup_join(candidates, gloss_counts, "gloss", salt_by="word")
        .withColumn("expected", col("anywhere") / total_words * col("uses"))
        .selectExpr(
            "*",
            "sightings * ln(sightings / expected) - sightings + expected AS evidence",
        )
        .filter(f"sightings > expected AND evidence >= {MIN_ASSOCIATION_SCORE}")
        .groupBy("word")
        .agg(expr(f"min_by(gloss, struct(-{score_sql}, gloss)) AS gloss"))
    )


def _words(text: str) -> Column:
    lowered = lower(text)
    is_ascii = length(text) == octet_length(text)
    unaccented = when(is_ascii, lowered).otherwise(
        translate(lowered, _ACCENTED, _PLAIN)
    )
    return regexp_extract_all(unaccented, lit(r"([\p{L}\p{M}\p{N}']+)"))


def _add_gloss_columns(texts: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Add ``foreignness`` and ``glossed``, shuffling words only if the vocabulary is very large."""
    if vocabulary.count() > MAX_BROADCAST_WORDS:
        return texts.join(
            force_shuffle_join(_gloss_by_join(texts, key, vocabulary)), key, "left"
        )
    glossed = texts.withColumn("reading", _gloss_by_lookup(vocabulary.toArrow()))
    foreignness = F.round("reading.foreignness", 6).alias("foreignness")
    return glossed.select(*texts.columns, foreignness, "reading.glossed")


def _gloss_by_lookup(vocabulary: pa.Table) -> Column:
    """Compute the same result as ``_gloss_by_join`` with a map-side lookup of ``words``."""
    vocab_words, odds, glosses = (
        vocabulary[name].combine_chunks() for name in ("word", "odds", "gloss")
    )

    def gloss_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.flatten().dictionary_encode()
        row_indices = get_parent_indices(texts)
        num_rows = len(texts)
        words = encoded.dictionary
        word_indices = encoded.indices

        def sum_per_row(word_values: pa.Array) -> np.ndarray:
            return np.bincount(
                row_indices, word_values.cast("double").take(word_indices), num_rows
            ).astype(float)

        vocab_indices = pc.index_in(words, vocab_words)
        is_non_latin = pc.match_substring_regex(words, r"[^\P{L}\p{Latin}]").cast(
            "double"
        )
        foreignness = sum_per_row(pc.coalesce(odds.take(vocab_indices), is_non_latin))
        gloss = glosses.take(vocab_indices).cast(words.type)
        english = pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(num_rows + 1)),
            pc.coalesce(gloss, words).take(word_indices),
            mask=pa.array(sum_per_row(gloss.is_valid()) == 0),
        )
        glossed = pc.binary_join(english, pa.scalar(" ", words.type))
        return pa.StructArray.from_arrays(
            [foreignness, glossed], ["foreignness", "glossed"]
        )

    return arrow_udf(gloss_batch, "struct<foreignness:double,glossed:string>")("words")


def _gloss_by_join(texts: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Compute each text's ``foreignness``, and its ``glossed`` form if any word has a gloss.

    An out-of-vocabulary word counts as foreign if it contains non-Latin letters.
    """
    words = texts.selectExpr(key, "posexplode(words) AS (place, word)")
    is_non_latin = col("word").rlike(r"[\p{L}&&\P{IsLatin}]").cast("double")
    ordered_words_sql = (
        "sort_array(collect_list(struct(place, coalesce(gloss, word) AS word))).word"
    )
    return (
        lookup_join(words, vocabulary, "word", salt_by=key)
        .groupBy(key)
        .agg(
            F.round(F.sum(coalesce("odds", is_non_latin)), 6).alias("foreignness"),
            expr(
                f"if(count(gloss) > 0, array_join({ordered_words_sql}, ' '), NULL) AS glossed"
            ),
        )
    )
