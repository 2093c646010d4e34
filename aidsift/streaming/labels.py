"""Streaming jobs that maintain the current labels and the labelled message store."""

from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from aidsift.cluster import materialize, repartition_if_needed
from aidsift.operators.consolidation import (
    add_cleaned_message,
    attach_labels,
    drop_null_messages,
)
from aidsift.operators.joins import force_shuffle_join
from aidsift.operators.labels import current_labels
from aidsift.streaming.job import StreamJob


class CurrentLabels(StreamJob):
    """Maintains the labels with the highest ``cat_seq`` per id, regardless of arrival order."""

    schema = "id bigint, cat_seq bigint, labels array<string>, label_sum int"
    key = ("id",)

    def start(
        self, categories: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query."""
        return self._start(categories, interval, self.upsert)

    def upsert(self, categories: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of labels and return the rows with a new id or a higher ``cat_seq``."""
        incoming_df = current_labels(categories).withColumn("label_sum", size("labels"))
        existing_df = self.table.read(batch_id, ids=categories).selectExpr(
            "id", "cat_seq AS known_seq"
        )
        joined_df = incoming_df.join(force_shuffle_join(existing_df), "id", "left")
        updates_df = joined_df.filter("known_seq IS NULL OR cat_seq > known_seq").drop(
            "known_seq"
        )
        return self.table.apply(updates_df, batch_id)


class LiveStore(StreamJob):
    """Maintains the message store from the message and label streams, in any arrival order.

    Each batch writes only its new messages and the stored messages whose id received new labels.
    """

    schema = "msg_seq bigint, id bigint, labels array<string>, label_sum int, cleaned_message string"
    key = ("msg_seq",)

    def start(
        self,
        messages: DataFrame,
        categories: DataFrame,
        stop_words: Collection[str],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query."""
        texts_df = drop_null_messages(messages).select("msg_seq", "id", "message")
        combined_df = texts_df.unionByName(categories, allowMissingColumns=True)
        return self._start(
            combined_df, interval, partial(self._merge, stop_words=stop_words)
        )

    @cached_property
    def _labels(self) -> CurrentLabels:
        return CurrentLabels(self.spark, f"{self.folder}/labels")

    def _merge(
        self, batch_df: DataFrame, batch_id: int, stop_words: Collection[str]
    ) -> None:
        label_updates_df = self._labels.upsert(
            batch_df.filter("cat_seq IS NOT NULL"), batch_id
        )
        incoming_df = add_cleaned_message(
            repartition_if_needed(drop_null_messages(batch_df), "msg_seq"), stop_words
        )
        stale_df = self.table.read(batch_id, ids=label_updates_df)
        columns = "msg_seq", "id", "cleaned_message"
        affected_df = materialize(
            incoming_df.select(*columns).union(stale_df.select(*columns))
        )
        labelled_df = attach_labels(
            affected_df, self._labels.table.read(batch_id + 1, ids=affected_df)
        )
        self.table.apply(labelled_df.withColumn("label_sum", size("labels")), batch_id)
