"""A merge-on-read Parquet table that supports appends and upserts from micro-batches."""

import math
import operator
import re
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from aidsift.operators.joins import semi_join
from aidsift.sources import folders

_MAX_ID_RANGES = 64
_ID_BUCKETS = 4096


class _Segment(NamedTuple):
    """A directory holding the net changes of batches ``first`` to ``last``, inclusive."""

    first: int
    last: int


@dataclass(frozen=True)
class LiveTable:
    """A table in which each micro-batch writes its rows to a segment named after the batch ID.

    A replayed batch overwrites its segment, so writes are idempotent. Readers see only committed
    segments and the latest row for each ``key``. Without a key, the table is append-only.

    Every ``fan_in`` segments at one level are compacted into one at the next level, so read and
    write amplification both grow logarithmically with the number of batches. Superseded segments
    are deleted one batch later, if this instance wrote them. Tables with an ``id`` column are
    sorted by it, so that selective lookups skip most pages and files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    fan_in: int = 8
    _written: set[_Segment] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def apply(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append or upsert a batch with at most one row per key, and return the written rows."""
        prior_segments = self._parts(before=batch_id)
        new_segment = _Segment(batch_id, batch_id)
        for segment in [
            s for s in self._written if s.last < batch_id and s not in prior_segments
        ]:
            folders.delete(self.spark, self._folder(segment))
            self._written.remove(segment)
        self._write(df, new_segment)

        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [
            segment for segment in prior_segments if segment.first > batch_id - span
        ]
        if to_compact:
            compacted_df = self._net(self._scan([*to_compact, new_segment]))
            if "id" in compacted_df.columns:
                compacted_df = compacted_df.repartitionByRange(
                    "id", compacted_df.columns[0]
                )
            self._write(compacted_df, _Segment(to_compact[0].first, batch_id))
        return self._scan([new_segment]).drop("_batch")

    def read(self, before: float = math.inf, ids: DataFrame | None = None) -> DataFrame:
        """Return the snapshot preceding batch ``before``, optionally filtered to ``ids``."""
        segments = self._parts(before)
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._scan(segments)
        if ids is not None:
            pruned_df = df.filter(_build_id_range_filter(ids.select("id").dropna()))
            df = semi_join(pruned_df, ids, "id", struct(*df.columns)).select(df.columns)
        return self._net(df) if len(segments) > 1 else df.drop("_batch")

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/batches-{segment.first:09d}-{segment.last:09d}"

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        sorted_df = df.sortWithinPartitions("id") if "id" in df.columns else df
        sorted_df.write.mode("overwrite").parquet(self._folder(segment))
        self._written.add(segment)

    def _parts(self, before: float) -> list[_Segment]:
        """List the fewest committed segments covering batch IDs below ``before``, oldest first."""
        markers = folders.matching(self.spark, f"{self.path}/batches-*/_SUCCESS")
        batch_ranges = (
            re.search(r"(\d+)-(\d+)/_SUCCESS$", marker.path).groups()
            for marker in markers
        )
        committed = [_Segment(int(first), int(last)) for first, last in batch_ranges]
        selected = []
        for segment in sorted(committed, key=lambda s: (s.first, -s.last)):
            if segment.last < before and (
                not selected or segment.first > selected[-1].last
            ):
                selected.append(segment)
        return selected

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        segment_dir = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        df = self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))
        return df.selectExpr("*", f"int(right({segment_dir}, 9)) AS _batch")

    def _net(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, or all rows if the table has no key."""
        columns = versions_df.drop("_batch").columns
        if not self.key:
            return versions_df.select(*columns)
        values = struct(*(name for name in columns if name not in self.key))
        latest_df = versions_df.groupBy(*self.key).agg(
            max_by(values, "_batch").alias("_latest")
        )
        return latest_df.select(*self.key, "_latest.*").select(*columns)


def _build_id_range_filter(ids: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that covers ``ids`` with a bounded number of ranges."""
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return lit(False)
    bucket = expr(f"id DIV {(max_id - min_id) // _ID_BUCKETS + 1}")
    spans = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_ID_RANGES - 1])]
    ranges = (
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(spans)])
    )
    return reduce(operator.or_, (col("id").between(*bounds) for bounds in ranges))
