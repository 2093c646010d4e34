"""Base class and shared helpers for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aidsift.cluster import get_target_partitions
from aidsift.streaming.live_table import LiveTable

# These jobs use no watermark, so state is never evicted and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A resumable streaming job that stores its checkpoint and result table under ``folder``.

    Subclasses define the result's ``schema`` and ``key``, and a ``start`` method that takes their
    inputs.
    """

    spark: SparkSession
    folder: str

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]] = ()

    @cached_property
    def table(self) -> LiveTable:
        """The job's result table."""
        return LiveTable(self.spark, f"{self.folder}/result", self.schema, self.key)

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def _start(
        self,
        stream: DataFrame,
        interval: str | None,
        apply_batch: Callable[[DataFrame, int], object] | None = None,
    ) -> StreamingQuery:
        """Start an update-mode query that sends each batch to ``apply_batch`` or the table."""
        writer = stream.writeStream.foreachBatch(apply_batch or self.table.apply)
        return start_query(
            self.spark, writer.outputMode("update"), self.folder, interval
        )


def start_query(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that is checkpointed under ``job_dir``.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the config when it starts."""
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_target_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
