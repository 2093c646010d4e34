"""Queries for the feature vocabulary and the classifiers' feature vectors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidsift.cluster import materialize, resolve_output_dir
from aidsift.models.features import (
    FeatureSettings,
    Vocabulary,
    select_terms,
    term_statistics,
)
from aidsift.models.stages import TextStages
from aidsift.operators.consolidation import deduplicate_inbox, drop_null_messages
from aidsift.queries import inputs
from aidsift.sources.dictionaries import load_lexicon
from aidsift.sources.tables import Tables

# Maximum document frequency values in the search grid, as percentages of messages.
MAX_DF_PERCENTS = (50, 75, 100)


def feature_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary of the 5000 most frequent unigrams and bigrams."""
    tables = Tables(spark, data_dir)
    path = _save_vocabulary(tables, inputs.load_tokenized_texts(tables), output)
    return spark.read.parquet(path).drop("idf")


def vocabulary_by_max_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary for each maximum document frequency threshold."""
    tables = Tables(spark, data_dir)
    term_stats_df = materialize(term_statistics(inputs.load_tokenized_texts(tables)))
    row_count = drop_null_messages(tables.messages).count()

    def build_vocabulary(max_df_percent: int) -> DataFrame:
        terms_df = select_terms(
            term_stats_df, row_count, FeatureSettings(max_df_percent=max_df_percent)
        )
        return terms_df.select(lit(max_df_percent).alias("max_df_percent"), "*").drop(
            "idf"
        )

    return reduce(DataFrame.union, map(build_vocabulary, MAX_DF_PERCENTS))


def tf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized term frequencies of each message."""
    tokenized_df, vocabulary = inputs.fit_vocabulary(
        inputs.load_tokenized_texts(Tables(spark, data_dir))
    )
    return vocabulary.term_weights(tokenized_df, "msg_seq", use_idf=False).drop("idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of each message."""
    tokenized_df, vocabulary = inputs.fit_vocabulary(
        inputs.load_tokenized_texts(Tables(spark, data_dir))
    )
    return vocabulary.term_weights(tokenized_df, "msg_seq", use_idf=True)


def weighted_features(
    spark: SparkSession,
    data_dir: str,
    text_weight: float = 0.5,
    verb_weight: float = 1.0,
) -> DataFrame:
    """Return the feature matrix in long format: weighted term frequencies, then the verb flag."""
    tables = Tables(spark, data_dir)
    analyzed_df = TextStages.of(load_lexicon(tables)).prepare(inputs.texts(tables))
    tokenized_df, vocabulary = inputs.fit_vocabulary(analyzed_df)
    settings = FeatureSettings(text_weight=text_weight, verb_weight=verb_weight)
    return _to_long_format(
        vocabulary.vectorize(tokenized_df, "msg_seq", settings), "msg_seq"
    )


def featurize_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the stored messages, then use it to vectorize the inbox."""
    tables = Tables(spark, data_dir)
    text_stages = TextStages.of(load_lexicon(tables))
    path = _save_vocabulary(tables, text_stages.prepare(inputs.texts(tables)), output)
    inbox_df = text_stages.prepare(deduplicate_inbox(tables.inbox))
    return _to_long_format(
        Vocabulary.load(spark, path).vectorize(inbox_df, "inbox_id"), "inbox_id"
    )


def _save_vocabulary(
    tables: Tables, tokenized_df: DataFrame, output: str | None
) -> str:
    path = resolve_output_dir(tables.spark, "vocabulary", output)
    Vocabulary.fit(
        tokenized_df, row_count=drop_null_messages(tables.messages).count()
    ).save(path)
    return path


def _to_long_format(vectors_df: DataFrame, key_column: str) -> DataFrame:
    return vectors_df.selectExpr(
        key_column, "inline_outer(features) AS (feature_index, value)"
    )
