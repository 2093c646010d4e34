"""An append-only store of keyed rows, organised as levelled sorted runs like an LSM tree."""

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aidsift.cluster import new_scratch_dir, get_target_partitions
from aidsift.sources import folders

_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


class SortedRuns:
    """A store of rows with unique keys, appended in batches. Use it as a context manager.

    Each run is a Parquet table, bucketed and sorted by the key, so a sort-merge join shuffles only
    the new batch and never a run. When a level has ``fan_in`` runs they are compacted into one run
    of the next level, which keeps the number of runs logarithmic.

    By default, runs are written to the shared scratch directory and deleted on exit. If ``folder``
    is given, they persist: a manifest is committed after each batch, and later sessions resume from
    the latest complete manifest, so a partially written batch is never visible. A persistent folder
    supports one writer at a time. Its files are never deleted; runs that the latest manifest does
    not list are obsolete.
    """

    def __init__(
        self, spark: SparkSession, key: str, fan_in: int = 2, folder: str | None = None
    ):
        if fan_in < 2:
            raise ValueError("A compaction must merge at least two runs.")
        self._spark = spark
        self._key = key
        self._fan_in = fan_in
        self._is_lasting = folder is not None
        self._folder = folders.qualify_path(
            spark, folder or new_scratch_dir(spark, "sorted-runs")
        )
        self._buckets = min(
            get_target_partitions(spark), int(spark.conf.get(_MAX_BUCKETS_CONF))
        )
        self.levels: list[list[str]] = []

    def __enter__(self) -> "SortedRuns":
        if manifest := folders.read_manifest(self._spark, self._folder):
            self._buckets, self.levels = manifest["buckets"], manifest["levels"]
            for table_name in self._names():
                self._register(table_name, manifest["columns"])
        return self

    def __exit__(self, *_: object) -> None:
        for level in self.levels:
            self._release(level)

    def add_unseen(self, batch_df: DataFrame) -> None:
        """Write the rows whose keys are not yet stored as a new run. Batch keys must be unique."""
        self._compact()
        new_df = self._in_buckets(batch_df)
        for run_df in self._runs():
            new_df = new_df.join(run_df.hint("merge"), self._key, "anti")
        self._write(new_df, 0)
        if self._is_lasting:
            layout = {"columns": new_df.schema.toDDL(), "buckets": self._buckets}
            folders.add_manifest(
                self._spark, self._folder, layout | {"levels": self.levels}
            )

    def rows(self) -> DataFrame:
        """Return all stored rows. Requires at least one stored batch."""
        return reduce(DataFrame.unionByName, self._runs())

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows whose keys are in ``batch_df``. Requires at least one stored batch."""
        keys_df = self._in_buckets(batch_df.select(self._key)).hint("merge")
        matched_dfs = (
            run_df.join(keys_df, self._key, "semi") for run_df in self._runs()
        )
        return reduce(DataFrame.unionByName, matched_dfs)

    def _names(self) -> list[str]:
        return [table_name for level in self.levels for table_name in level]

    def _runs(self) -> Iterator[DataFrame]:
        return map(self._spark.table, self._names())

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, self._key)

    def _compact(self) -> None:
        for level_index, level in enumerate(self.levels):
            if len(level) >= self._fan_in:
                merged_df = reduce(DataFrame.unionByName, map(self._spark.table, level))
                self._write(self._in_buckets(merged_df), level_index + 1)
                self._release(level)

    def _write(self, df: DataFrame, level_index: int) -> None:
        table_name = f"sorted_run_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._buckets, self._key).sortBy(self._key)
        writer.saveAsTable(table_name, "parquet", path=f"{self._folder}/{table_name}")
        if level_index == len(self.levels):
            self.levels.append([])
        self.levels[level_index].append(table_name)

    def _register(self, table_name: str, schema_ddl: str) -> None:
        """Register an existing run in the catalog, as its files lack bucket and sort metadata."""
        location = f"{self._folder}/{table_name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._buckets} BUCKETS"
            f" LOCATION '{location}'"
        )

    def _release(self, level: list[str]) -> None:
        while level:
            table_name = level.pop()
            self._spark.sql(f"DROP TABLE {table_name}")
            if not self._is_lasting:
                folders.delete(self._spark, f"{self._folder}/{table_name}")
