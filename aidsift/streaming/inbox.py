"""Streaming jobs for incoming messages. Each job deduplicates deliveries by ``inbox_id``."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from aidsift.functions.cleaning import clean_message
from aidsift.functions.expressions import utc_date, utc_hour
from aidsift.models.classifier import Classifier
from aidsift.operators.consolidation import add_cleaned_message, drop_null_messages
from aidsift.operators.words import count_words, top_words, filter_words_with_letters
from aidsift.sources import schemas
from aidsift.streaming.duplicates import deduplicate_stream
from aidsift.streaming.job import StreamJob, start_query


@dataclass(frozen=True)
class CleanInbox:
    """Writes cleaned incoming messages to a table and quarantines those with null text."""

    spark: SparkSession
    folder: str

    def start(
        self, inbox: DataFrame, stop_words: Collection[str], interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The ``inbox.without_text`` metric counts quarantined rows."""
        df = (
            add_cleaned_message(deduplicate_stream(inbox, "inbox_id"), stop_words)
            .observe("inbox", expr("count_if(message IS NULL) AS without_text"))
            .selectExpr("*", "if(message IS NULL, 'set_aside', 'cleaned') AS status")
        )
        writer = df.writeStream.format("parquet").partitionBy("status")
        return start_query(
            self.spark, writer.option("path", self._path), self.folder, interval
        )

    def result(self) -> DataFrame:
        """Return the cleaned messages written so far."""
        return self._with_status("cleaned")

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined so far for having null text."""
        return self._with_status("set_aside").drop("cleaned_message")

    @property
    def _path(self) -> str:
        return f"{self.folder}/result"

    def _with_status(self, status: str) -> DataFrame:
        schema = f"{schemas.INBOX.toDDL()}, cleaned_message string, status string"
        df = self.spark.read.schema(schema).parquet(self._path)
        return df.filter(col("status") == status).drop("status")


class ClassifyInbox(StreamJob):
    """Predicts labels for incoming messages with a saved model."""

    schema = "inbox_id bigint, received_at timestamp, cleaned_message string, flagged array<string>"

    def start(
        self, inbox: DataFrame, model_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Load the model, then start or resume the query."""
        classifier = Classifier.load(self.spark, model_dir)

        def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.apply(
                classifier.classify(batch_df, "inbox_id").drop("message"), batch_id
            )

        messages = deduplicate_stream(
            inbox.select("inbox_id", "received_at", "message"), "inbox_id"
        )
        return self._start(messages, interval, classify_batch)


class GenreCounts(StreamJob):
    """Counts messages per genre and UTC hour of ``sent_at``, falling back to ``received_at``."""

    schema = "hour_start timestamp, genre string, message_count bigint"
    key = ("hour_start", "genre")

    def start(self, inbox: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        hour = utc_hour(coalesce("sent_at", "received_at")).alias("hour_start")
        messages = (
            drop_null_messages(inbox)
            .filter("genre IS NOT NULL")
            .select("inbox_id", hour, "genre")
        )
        grouped = deduplicate_stream(messages, "inbox_id").groupBy(*self.key)
        return self._start(grouped.agg(count("*").alias("message_count")), interval)


class DailyTopWords(StreamJob):
    """Maintains the most frequent words for each UTC day."""

    schema = "received_date date, word string, occurrences bigint, word_rank int"
    key = ("received_date", "word_rank")

    def start(
        self, inbox: DataFrame, stop_words: Collection[str], interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query."""
        day = utc_date(col("received_at")).alias("received_date")
        messages = deduplicate_stream(
            drop_null_messages(inbox).select("inbox_id", day, "message"), "inbox_id"
        )
        counts = count_words(
            messages, clean_message(col("message"), stop_words), "received_date"
        )
        return self._start(filter_words_with_letters(counts), interval, self._rank)

    def _rank(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Re-rank the previous top words and updated words, which suffices as counts only grow."""
        candidates = (
            self.table.read(before=batch_id)
            .drop("word_rank")
            .unionByName(updated_counts)
        )
        grouped = candidates.groupBy("received_date", "word")
        latest_counts = grouped.agg(F.max("occurrences").alias("occurrences"))
        self.table.apply(top_words(latest_counts, "received_date"), batch_id)
