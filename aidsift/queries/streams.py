"""Queries that run each streaming job from scratch until all available input is processed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from aidsift.cluster import new_scratch_dir
from aidsift.operators.labels import label_names
from aidsift.queries import inputs
from aidsift.sources.dictionaries import load_stop_words
from aidsift.sources.tables import Tables
from aidsift.streaming.inbox import (
    ClassifyInbox,
    CleanInbox,
    DailyTopWords,
    GenreCounts,
)
from aidsift.streaming.labels import CurrentLabels, LiveStore
from aidsift.streaming.predictions import FlagCounts, LiveConfusion

log = logging.getLogger(__name__)


def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict labels for each incoming message."""
    tables = Tables(spark, data_dir)
    job = ClassifyInbox(spark, new_scratch_dir(spark, "stream"))
    job.start(
        tables.stream("inbox"), inputs.fit_and_save_model(tables)
    ).awaitTermination()
    return job.result()


def stream_clean_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean incoming messages, excluding those without text."""
    tables = Tables(spark, data_dir)
    job = CleanInbox(spark, new_scratch_dir(spark, "stream"))
    job.start(tables.stream("inbox"), load_stop_words(tables)).awaitTermination()
    log.info("Set aside %d messages without text", job.set_aside().count())
    return job.result()


def stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming messages per hour and genre."""
    tables = Tables(spark, data_dir)
    job = GenreCounts(spark, new_scratch_dir(spark, "stream"))
    job.start(tables.stream("inbox")).awaitTermination()
    return job.result()


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words per day in incoming messages."""
    tables = Tables(spark, data_dir)
    job = DailyTopWords(spark, new_scratch_dir(spark, "stream"))
    job.start(tables.stream("inbox"), load_stop_words(tables)).awaitTermination()
    return job.result()


def stream_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming label rows and corrections, and return the latest labels per id."""
    tables = Tables(spark, data_dir)
    job = CurrentLabels(spark, new_scratch_dir(spark, "stream"))
    job.start(tables.stream("message_categories")).awaitTermination()
    return job.result()


def stream_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the message and label streams into the message store, and return its contents."""
    tables = Tables(spark, data_dir)
    job = LiveStore(spark, new_scratch_dir(spark, "stream"))
    streams = tables.stream("messages"), tables.stream("message_categories")
    job.start(*streams, load_stop_words(tables)).awaitTermination()
    return job.result()


def stream_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prediction calls that flag each label, per day and model."""
    tables = Tables(spark, data_dir)
    job = FlagCounts(spark, new_scratch_dir(spark, "stream"))
    job.start(
        tables.stream("prediction_log"), label_names(tables.categories)
    ).awaitTermination()
    return job.result()


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrices from the prediction and ground-truth streams."""
    tables = Tables(spark, data_dir)
    job = LiveConfusion(spark, new_scratch_dir(spark, "stream"))
    streams = tables.stream("prediction_log"), tables.stream("message_categories")
    job.start(*streams).awaitTermination()
    return job.result()
