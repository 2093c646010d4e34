"""Utilities for running jobs safely on a cluster: shared scratch storage and bounded collects."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 64
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a dictionary, exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="aidsift-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """Log and return ``output_dir``, defaulting to a new scratch directory."""
    path = output_dir or new_scratch_dir(spark, name)
    log.info("Output %r goes to %s", name, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write a new compressed Parquet table that the caller can delete."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when each query finishes instead of waiting for garbage collection.

    The setting is session-wide, so use this only for blocks that materialize all their results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_target_partitions(spark: SparkSession) -> int:
    """Return the partition count for a full table: the shuffle partitions, at least one per core.

    In local mode, use the core count unless shuffle partitions are explicitly configured.
    """
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    )
    if configured is None and _is_local(spark):
        return get_core_count(spark)
    return max(
        int(configured or spark.conf.get(_SHUFFLE_PARTITIONS)), get_core_count(spark)
    )


def repartition_if_needed(
    rows: DataFrame, *key_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition to one partition per core if the input has too few; otherwise skip the shuffle.

    If ``rows`` is more than a filtered scan, pass its source DataFrame as ``scan``.
    """
    num_cores = get_core_count(rows.sparkSession)
    if 2 * (rows if scan is None else scan).rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores, *key_cols)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``TooManyRowsError`` if it exceeds ``max_rows``.

    At most ``max_rows + 1`` rows are fetched to the driver.
    """
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise TooManyRowsError(f"Found more than {max_rows} {description}.")
    return collected


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    num_threads: int = 0,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return the results in the order of ``items``.

    Defaults to two threads per core so that query planning overlaps with execution, capped at
    ``_MAX_THREADS`` to avoid overloading the Spark scheduler.
    """
    with ThreadPoolExecutor(
        num_threads or min(2 * get_core_count(spark), _MAX_THREADS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
