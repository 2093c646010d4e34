"""Queries that predict labels for new messages."""

from pyspark.sql import DataFrame, SparkSession

from aidsift.cluster import resolve_output_dir, new_scratch_dir
from aidsift.operators.consolidation import deduplicate_inbox
from aidsift.operators.voting import vote_by_neighbors
from aidsift.plans import classify
from aidsift.plans.route import RoutingRun
from aidsift.plans.train import train
from aidsift.plans.translate import classify_translated
from aidsift.queries import inputs
from aidsift.queries.loading import SAMPLE_INDEXES
from aidsift.sources.dictionaries import load_lexicon
from aidsift.sources.tables import Tables


def classify_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model, then return each inbox message's flagged and unflagged labels."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, "classified", output)
    classify.classify_inbox(
        spark, inputs.fit_and_save_model(tables), tables.path("inbox"), output_dir
    )
    predictions_df = classify.read_results(spark, output_dir)
    return predictions_df.select("inbox_id", "cleaned_message", "flagged", "unflagged")


def classify_translated_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each field message in English, with its predicted and ground-truth labels."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, "classified", output)
    input_paths = tables.path("field_messages"), tables.path("translation_pairs")
    classify_translated(
        spark, *input_paths, inputs.fit_and_save_model(tables), output_dir
    )
    predictions_df = spark.read.parquet(output_dir)
    return predictions_df.select(
        "msg_seq", "is_foreign", "english", "cleaned_message", "flagged", "actual"
    )


def classify_stored_samples(
    spark: SparkSession, data_dir: str, indexes: tuple[int, ...] = SAMPLE_INDEXES
) -> DataFrame:
    """Predict labels for the stored messages at the given row indexes."""
    tables = Tables(spark, data_dir)
    model_dir = new_scratch_dir(spark, "model")
    store_path = inputs.materialize_store(tables)
    train(spark, store_path, model_dir, load_lexicon(tables))
    return classify.classify_stored_rows(spark, model_dir, store_path, indexes)


def route_inbox_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load, train and classify in one run, and return the messages routed to each label."""
    pipeline = RoutingRun(spark, resolve_output_dir(spark, "routing", output))
    pipeline.run(Tables(spark, data_dir))
    return pipeline.routes()


def nearest_neighbor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox message's five nearest labelled neighbors and majority-vote labels."""
    tables = Tables(spark, data_dir)
    labelled_df, text_stages, vocabulary = inputs.build_labelled_vectors(tables)
    inbox_df = vocabulary.vectorize(
        text_stages.prepare(deduplicate_inbox(tables.inbox)), "inbox_id"
    )
    return vote_by_neighbors(labelled_df, "msg_seq", inbox_df, "inbox_id")
