"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from aidsift.models import search
from aidsift.models.classifier import ClassifierConfig
from aidsift.operators.labels import label_names
from aidsift.plans import classify, evaluate, load, resampling, train, translate
from aidsift.plans.overview import refresh_charts
from aidsift.plans.route import RoutingRun
from aidsift.session import build_session
from aidsift.sources import schemas
from aidsift.sources.dictionaries import load_lexicon, load_stop_words
from aidsift.sources.store import replace_table
from aidsift.sources.tables import Tables, read_parquet_stream, read_validated_parquet
from aidsift.streaming.inbox import (
    ClassifyInbox,
    CleanInbox,
    DailyTopWords,
    GenreCounts,
)
from aidsift.streaming.labels import CurrentLabels, LiveStore
from aidsift.streaming.predictions import FlagCounts, LiveConfusion

PARAM_GRIDS = {
    "forests": search.FOREST_GRID,
    "wide": search.WIDE_GRID,
    "best-known": (ClassifierConfig(),),
}

# Maps each live table to its streaming job class and a function that loads the job's inputs.
LIVE_TABLES = {
    "clean-inbox": (CleanInbox, lambda t: (t.stream("inbox"), load_stop_words(t))),
    "genre-counts": (GenreCounts, lambda t: (t.stream("inbox"),)),
    "top-words": (DailyTopWords, lambda t: (t.stream("inbox"), load_stop_words(t))),
    "labels": (CurrentLabels, lambda t: (t.stream("message_categories"),)),
    "store": (
        LiveStore,
        lambda t: (
            t.stream("messages"),
            t.stream("message_categories"),
            load_stop_words(t),
        ),
    ),
    "flag-counts": (
        FlagCounts,
        lambda t: (t.stream("prediction_log"), label_names(t.categories)),
    ),
    "confusion": (
        LiveConfusion,
        lambda t: (t.stream("prediction_log"), t.stream("message_categories")),
    ),
}

_ARGUMENTS = {
    "message_files": {"help": "glob pattern of the message CSV files"},
    "label_files": {
        "help": "glob pattern of the label CSV files, paired in name order"
    },
    "messages": {"help": "Parquet table of messages"},
    "categories": {"help": "Parquet table of packed label strings"},
    "inbox": {"help": "Parquet table of new messages"},
    "field_messages": {"help": "Parquet table of messages in any language"},
    "pairs": {"help": "Parquet table of originals and their translations"},
    "tables": {"help": "folder of the input tables, each as <name>.parquet"},
    "store": {"help": "Parquet table of the message store"},
    "model": {"help": "model folder"},
    "output": {"help": "folder for the result"},
    "texts": {"nargs": "+", "help": "messages to classify"},
    "indexes": {"nargs": "+", "type": int, "help": "row indexes, counted from 0"},
    "live_table": {"choices": LIVE_TABLES},
    "--dictionaries": {
        "required": True,
        "help": "folder of stop_words, lemmas and word_tags",
    },
    "--pairs": {
        "help": "translate foreign messages first, learning from this table of pairs"
    },
    "--report": {"help": "also write the report to this JSON file"},
    "--grid": {
        "choices": PARAM_GRIDS,
        "default": "forests",
        "help": "the settings to search",
    },
    "--interval": {
        "help": "keep running, with a batch every interval, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aidsift").setLevel(logging.INFO)
    args.pop("job")(build_session(), **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aidsift", description="Sort relief messages by topic."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Callable[..., None], *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "load-csv", _load_csv, "message_files", "label_files", "store", "--dictionaries"
    )
    add_command(
        "build-store", _build_store, "messages", "categories", "store", "--dictionaries"
    )
    add_command("export", _export, "store", "messages", "output")
    add_command("overview", _overview, "messages", "categories", "output")
    add_command("train", _train, "store", "model", "--dictionaries", "--grid")
    add_command("train-weighted", _train_weighted, "store", "model", "--dictionaries")
    add_command(
        "compare-samplings", _compare_samplings, "store", "output", "--dictionaries"
    )
    add_command("evaluate", _evaluate, "model", "store", "--report")
    add_command("classify", _classify, "model", "inbox", "output", "--pairs")
    add_command(
        "classify-translated",
        _classify_translated,
        "field_messages",
        "pairs",
        "model",
        "output",
    )
    add_command(
        "classify-stream", _classify_stream, "model", "inbox", "output", "--interval"
    )
    add_command("classify-text", _classify_text, "model", "texts")
    add_command("classify-stored", _classify_stored, "model", "store", "indexes")
    add_command("route", _route, "tables", "output")
    add_command("watch", _watch, "live_table", "tables", "output", "--interval")
    return parser


def _load_csv(
    spark: SparkSession,
    message_files: str,
    label_files: str,
    store: str,
    dictionaries: str,
) -> None:
    """Overwrite the store from CSV files, joining messages and labels by record position."""
    stop_words = load_stop_words(Tables(spark, dictionaries))
    load.load_csv_files(spark, message_files, label_files, store, stop_words)


def _build_store(
    spark: SparkSession, messages: str, categories: str, store: str, dictionaries: str
) -> None:
    """Overwrite the store from Parquet tables, joining messages and labels on id."""
    stop_words = load_stop_words(Tables(spark, dictionaries))
    load.build_store(spark, messages, categories, store, stop_words)


def _export(spark: SparkSession, store: str, messages: str, output: str) -> None:
    """Export the store as CSV."""
    messages_df = read_validated_parquet(spark, messages, schemas.MESSAGES)
    load.export_csv(spark.read.parquet(store), messages_df, output)


def _overview(spark: SparkSession, messages: str, categories: str, output: str) -> None:
    """Write the data series for the overview charts as JSON."""
    refresh_charts(
        read_validated_parquet(spark, messages, schemas.MESSAGES),
        read_validated_parquet(spark, categories, schemas.CATEGORIES),
        output,
    )


def _train(
    spark: SparkSession, store: str, model: str, dictionaries: str, grid: str
) -> None:
    """Tune, fit, save and evaluate the classifier."""
    lexicon = load_lexicon(Tables(spark, dictionaries))
    train.tune_and_evaluate(spark, store, model, lexicon, PARAM_GRIDS[grid])


def _train_weighted(
    spark: SparkSession, store: str, model: str, dictionaries: str
) -> None:
    """Fit, save and evaluate the classifier with a stratified split and sample weights."""
    train.train_weighted(spark, store, model, load_lexicon(Tables(spark, dictionaries)))


def _compare_samplings(
    spark: SparkSession, store: str, output: str, dictionaries: str
) -> None:
    """Compare training on the original, undersampled and oversampled data for each label."""
    lexicon = load_lexicon(Tables(spark, dictionaries))
    replace_table(resampling.compare_samplings(spark, store, lexicon).by_label, output)


def _evaluate(spark: SparkSession, model: str, store: str, report: str | None) -> None:
    """Evaluate a saved model on the labelled rows of a store."""
    evaluate.evaluate_model(spark, model, store, report)


def _classify(
    spark: SparkSession, model: str, inbox: str, output: str, pairs: str | None
) -> None:
    """Classify all new messages."""
    classify.classify_inbox(spark, model, inbox, output, pairs)


def _classify_translated(
    spark: SparkSession, field_messages: str, pairs: str, model: str, output: str
) -> None:
    """Translate and classify messages in any language, and report the gain from translation."""
    translate.classify_translated(spark, field_messages, pairs, model, output)


def _classify_stream(
    spark: SparkSession, model: str, inbox: str, output: str, interval: str | None
) -> None:
    """Classify the messages that have arrived since the last run."""
    inbox_stream = read_parquet_stream(spark, inbox, schemas.INBOX)
    ClassifyInbox(spark, output).start(inbox_stream, model, interval).awaitTermination()


def _classify_text(spark: SparkSession, model: str, texts: list[str]) -> None:
    """Show the predicted labels for messages given on the command line."""
    predictions_df = classify.classify_texts(spark, model, texts)
    predictions_df.select("message", "flagged").show(len(texts), truncate=False)


def _classify_stored(
    spark: SparkSession, model: str, store: str, indexes: list[int]
) -> None:
    """Show the predicted labels for the stored messages at the given row indexes."""
    predictions_df = classify.classify_stored_rows(spark, model, store, indexes)
    predictions_df.select("row_index", "message", "flagged").show(
        len(indexes), truncate=False
    )


def _route(spark: SparkSession, tables: str, output: str) -> None:
    """Load, train, classify and write one directory per label; resumes an interrupted run."""
    RoutingRun(spark, output).run(Tables(spark, tables))


def _watch(
    spark: SparkSession, live_table: str, tables: str, output: str, interval: str | None
) -> None:
    """Incrementally update a live table from newly arrived files."""
    job_class, load_inputs = LIVE_TABLES[live_table]
    job_class(spark, output).start(
        *load_inputs(Tables(spark, tables)), interval
    ).awaitTermination()
