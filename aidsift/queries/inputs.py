"""Input preparation steps shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aidsift.cluster import (
    materialize,
    resolve_output_dir,
    new_scratch_dir,
    repartition_if_needed,
)
from aidsift.models.features import Vocabulary
from aidsift.models.stages import LemmaTokenizer, TextStages
from aidsift.models.training_data import TrainingData
from aidsift.operators import consolidation
from aidsift.operators.labels import label_names
from aidsift.operators.words import tokenize_by_join
from aidsift.plans.load import build_store, load_csv_records
from aidsift.sources.dictionaries import (
    fits_in_memory,
    lemma_table,
    load_lemmas,
    load_lexicon,
    load_stop_words,
)
from aidsift.sources.tables import Tables
from aidsift.sources.uploads import split_uploads


def texts(tables: Tables) -> DataFrame:
    """Return ``msg_seq`` and ``message`` for non-null messages, repartitioned for parallelism."""
    return repartition_if_needed(
        consolidation.drop_null_messages(tables.messages).select("msg_seq", "message"),
        "msg_seq",
    )


def load_cleaned_texts(tables: Tables) -> DataFrame:
    """Return the output of ``texts`` with a ``cleaned_message`` column."""
    return consolidation.add_cleaned_message(texts(tables), load_stop_words(tables))


def load_tokenized_texts(tables: Tables) -> DataFrame:
    """Return the output of ``load_cleaned_texts`` with a ``tokens`` column."""
    return add_tokens(tables, load_cleaned_texts(tables))


def add_tokens(tables: Tables, cleaned_df: DataFrame) -> DataFrame:
    """Add ``tokens`` to cleaned messages, using a join if the lemmas do not fit in memory."""
    if fits_in_memory(tables, "lemmas"):
        return LemmaTokenizer(load_lemmas(tables)).transform(cleaned_df)
    return tokenize_by_join(cleaned_df, "msg_seq", lemma_table(tables))


def fit_vocabulary(tokenized_df: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Materialize the tokenized rows for reuse and fit the default vocabulary on them."""
    materialized_df = materialize(tokenized_df.drop("message", "cleaned_message"))
    return materialized_df, Vocabulary.fit(materialized_df)


def load_labelled_messages(tables: Tables) -> DataFrame:
    """Return ``msg_seq`` and ``labels`` for non-null messages with at least one label."""
    messages_df = consolidation.label_messages(tables.messages, tables.categories)
    return consolidation.filter_labelled(messages_df).select("msg_seq", "labels")


def load_cleaned_with_labels(tables: Tables, stop_words: Sequence[str]) -> DataFrame:
    """Return ``msg_seq``, ``cleaned_message`` and ``labels`` for all non-null messages."""
    cleaned_df = consolidation.clean_and_label(
        tables.messages, tables.categories, stop_words
    )
    return cleaned_df.select("msg_seq", "cleaned_message", "labels")


def build_labelled_vectors(tables: Tables) -> tuple[DataFrame, TextStages, Vocabulary]:
    """Vectorize the labelled messages using a vocabulary fitted on all messages."""
    lexicon = load_lexicon(tables)
    text_stages = TextStages.of(lexicon)
    tokenized_df, vocabulary = fit_vocabulary(
        text_stages.analyze(load_cleaned_with_labels(tables, lexicon.stop_words))
    )
    return (
        vocabulary.vectorize(consolidation.filter_labelled(tokenized_df), "msg_seq"),
        text_stages,
        vocabulary,
    )


def build_training_data(
    tables: Tables, labels: Sequence[str] | None = None
) -> TrainingData:
    """Prepare the labelled messages for training on ``labels`` (all labels by default)."""
    lexicon = load_lexicon(tables)
    labels = label_names(tables.categories) if labels is None else labels
    messages_df = consolidation.label_messages(tables.messages, tables.categories)
    messages_df = consolidation.add_cleaned_message(
        consolidation.filter_labelled(messages_df), lexicon.stop_words
    )
    return TrainingData.prepare(messages_df, labels, lexicon)


def materialize_store(tables: Tables, output: str | None = None) -> str:
    """Build the message store in ``output`` or a new directory, and return its path."""
    store_path = resolve_output_dir(tables.spark, "store", output)
    input_paths = tables.path("messages"), tables.path("message_categories")
    build_store(tables.spark, *input_paths, store_path, load_stop_words(tables))
    return store_path


def read_upload_records(tables: Tables, file_column: str) -> DataFrame:
    """Split the uploaded files in ``file_column`` into numbered records."""
    return split_uploads(
        repartition_if_needed(tables.uploads, "upload_id"), file_column
    )


def materialize_csv_store(tables: Tables, output: str | None = None) -> str:
    """Load the uploads into a store in ``output`` or a new directory, and return its path."""
    store_path = resolve_output_dir(tables.spark, "store", output)
    record_dfs = read_upload_records(tables, "messages_csv"), read_upload_records(
        tables, "categories_csv"
    )
    load_csv_records(*record_dfs, store_path, load_stop_words(tables))
    return store_path


def fit_and_save_model(tables: Tables) -> str:
    """Fit the classifier with the best known hyperparameters, save it and return its path."""
    model_dir = new_scratch_dir(tables.spark, "model")
    build_training_data(tables).fit().save(model_dir)
    return model_dir
