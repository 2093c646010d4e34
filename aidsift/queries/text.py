"""Queries for message cleaning, stemming, tokenisation and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from aidsift.functions import tokens
from aidsift.functions.cleaning import normalize_text
from aidsift.models.stages import TextStages
from aidsift.operators import words
from aidsift.operators.joins import force_shuffle_join
from aidsift.operators.labels import dense_label_names, label_names
from aidsift.operators.translation import translate_foreign
from aidsift.queries import inputs
from aidsift.sources.dictionaries import (
    VERB_TAGS,
    fits_in_memory,
    lemma_table,
    load_lemmas,
    load_lexicon,
    load_stop_words,
    load_word_tags,
)
from aidsift.sources.tables import Tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised text of each message, before stemming."""
    tables = Tables(spark, data_dir)
    cleaned = normalize_text(col("message"), load_stop_words(tables)).alias("cleaned")
    return inputs.texts(tables).select("msg_seq", cleaned)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalised word with its stem and occurrence count."""
    return words.add_stems(words.count_words(clean_text(spark, data_dir), "cleaned"))


def clean_and_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, stemmed text used for storage, training and classification."""
    word_count = size(tokens.words(col("cleaned_message"))).alias("word_count")
    return inputs.load_cleaned_texts(Tables(spark, data_dir)).select(
        "msg_seq", "cleaned_message", word_count
    )


def lemma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's lemmatised tokens and how many differ from the raw tokens."""
    df = inputs.load_tokenized_texts(Tables(spark, data_dir))
    df = df.withColumn("raw", tokens.extract_raw_tokens(col("cleaned_message")))
    changed_count = "size(filter(tokens, (token, place) -> token != raw[place]))"
    return df.selectExpr(
        "msg_seq", "tokens", f"if(tokens = raw, 0, {changed_count}) AS changed"
    )


def sentence_first_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence of the cleaned messages with its first token's part-of-speech tag."""
    tables = Tables(spark, data_dir)
    df = inputs.load_cleaned_texts(tables)
    key = "msg_seq"
    if fits_in_memory(tables, "lemmas", "word_tags"):
        return words.tag_sentences(df, key, load_lemmas(tables), load_word_tags(tables))
    return words.tag_sentences_by_join(
        df, key, lemma_table(tables), tables.read("word_tags")
    )


def starting_verb_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages in which any sentence starts with a verb, as a boolean and a number."""
    tables = Tables(spark, data_dir)
    if fits_in_memory(tables, "lemmas", "word_tags"):
        df = TextStages.of(load_lexicon(tables)).prepare(inputs.texts(tables))
    else:
        verbs_df = sentence_first_tags(spark, data_dir).filter(
            col("tag").isin(*VERB_TAGS)
        )
        flags_df = verbs_df.select("msg_seq", lit(1.0).alias("verb_flag")).distinct()
        df = (
            inputs.texts(tables)
            .join(force_shuffle_join(flags_df), "msg_seq", "left")
            .fillna(0, "verb_flag")
        )
    return df.selectExpr(
        "msg_seq", "verb_flag = 1 AS starting_verb", "verb_flag AS feature"
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each message."""
    return words.count_terms(
        inputs.load_tokenized_texts(Tables(spark, data_dir)), "msg_seq"
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stems across all messages, for use in a word cloud."""
    word_counts = words.filter_words_with_letters(
        words.count_words(clean_text(spark, data_dir), "cleaned")
    )
    stem_counts = words.add_stems(word_counts).groupBy("stem").sum("occurrences")
    return words.top_words(stem_counts.toDF("word", "occurrences"))


def top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stems for each label."""
    tables = Tables(spark, data_dir)
    df = inputs.load_cleaned_with_labels(tables, load_stop_words(tables))
    labels = dense_label_names(tables.categories)
    word_counts = words.count_words_by_label(df, "cleaned_message", labels)
    return words.top_words(words.filter_words_with_letters(word_counts), "label")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of frequent unigrams and bigrams without shuffling the terms."""
    return words.estimate_frequent_terms(
        inputs.load_tokenized_texts(Tables(spark, data_dir))
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncapped vocabulary size, overall ("*") and per label."""
    tables = Tables(spark, data_dir)
    df = inputs.load_cleaned_with_labels(tables, load_stop_words(tables))
    return words.estimate_distinct_terms(
        inputs.add_tokens(tables, df), label_names(tables.categories)
    )


def translate_foreign_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate messages into English where existing human translations allow."""
    return translate_foreign(Tables(spark, data_dir).messages)
