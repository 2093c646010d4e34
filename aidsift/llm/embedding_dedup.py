"""Near-duplicate detection for embeddings: join on spherical-cap filters, then verify exactly.

Exact duplicates are collapsed first. Only ids are grouped by filter, and a vector is shuffled only
to buckets that contain other vectors. Each bucket is verified in tiles of bounded size, which emit
link counts and a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aidsift.cluster import materialize, get_target_partitions
from aidsift.functions.arrow_lists import get_parent_indices
from aidsift.llm.cap_filters import SphericalCapFilters
from aidsift.llm.components import connected_components, local_components
from aidsift.llm.shared_keys import Entries, find_shared_keys
from aidsift.llm.text_bytes import lengths_to_offsets, is_run_start
from aidsift.operators.joins import lookup_join, force_shuffle_join

_DECODE_BATCH_ROWS = 512
_FILTERS_PER_VECTOR = 100
_TILE_KEY = ("bucket", "low", "high")
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> (abs(x) < double('inf')) <=> true)"""


def cluster_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings by cosine similarity, returning one row per input row.

    The output has ``vec_id``, ``n_links``, ``component_id`` (smallest reachable id) and ``kept``.
    Pairs below ``min_cosine``, computed in double precision, are never linked. A pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. ``tile_rows`` does not affect the result.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked.
    Neither are rows with a null id, which have no component and are kept. Vectors of different
    dimensions never link. Duplicate rows link to each other, and rows with the same id belong to
    the same component. Other columns are ignored, and empty input produces empty output.
    """
    hashed_df = embeddings.select(col("vec_id").cast("bigint"), "embedding").select(
        "vec_id",
        "embedding",
        when(expr(_IS_VALID_VECTOR), xxhash64("embedding")).alias("digest"),
        xxhash64(lit(1), "embedding").alias("check"),
    )
    grouped = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "check", "embedding"
    )
    points = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    points = materialize(points.withColumn("point", monotonically_increasing_id()))
    point_filters = materialize(_find_shared_filters(points, min_cosine, recall, seed))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify(batch, tile_offsets, min_cosine)
            for batch, tile_offsets in _rebatch_by_tile(batches)
        )

    tiled_df = _assign_tiles(points, point_filters, tile_rows).repartition(
        get_target_partitions(hashed_df.sparkSession), *_TILE_KEY
    )
    schema = "point bigint, first_id bigint, root bigint, links bigint"
    verified_df = materialize(
        tiled_df.sortWithinPartitions(*_TILE_KEY).mapInArrow(verify_partition, schema)
    )

    link_counts = verified_df.groupBy("point").agg(F.sum("links").alias("links"))
    duplicate_groups = points.join(
        force_shuffle_join(link_counts), "point", "left"
    ).selectExpr(
        "concat_ws(' ', digest, check) AS class",
        "first_id",
        "copies - 1 + nvl(links, 0) AS links",
    )
    members = hashed_df.selectExpr("vec_id", "digest || ' ' || check AS class")
    members = materialize(
        lookup_join(members, duplicate_groups, "class", salt_by="vec_id").drop("class")
    )
    edges = members.select("vec_id", "first_id").union(
        verified_df.select("first_id", "root")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    component_id = coalesce("component_id", "vec_id")
    return members.join(force_shuffle_join(components), "vec_id", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_shared_filters(
    points: DataFrame, min_cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return (``point``, ``filter``) pairs for the filters passed by more than one point."""
    num_points, filters_by_dim = points.count(), {}

    def emit_filter_keys(batch: pa.RecordBatch) -> Iterator[Entries]:
        normalized, offsets = _unit_vectors(batch["embedding"])
        dims = np.diff(offsets)
        point_ids = batch["point"].to_numpy()
        for dim in np.unique(dims).tolist():
            if dim not in filters_by_dim:
                filters_by_dim[dim] = SphericalCapFilters(
                    dim, num_points, min_cosine, recall, seed
                )
            indices = np.flatnonzero(dims == dim)
            for chunk in np.split(
                indices, range(_DECODE_BATCH_ROWS, len(indices), _DECODE_BATCH_ROWS)
            ):
                vectors = normalized[offsets[chunk, None] + np.arange(dim)]
                rows, filter_ids = filters_by_dim[dim].passed_by(vectors)
                yield filter_ids, point_ids[chunk[rows]]

    shared_df = find_shared_keys(
        points.select("point", "embedding"),
        emit_filter_keys,
        num_points * _FILTERS_PER_VECTOR,
    )
    return shared_df.selectExpr("owner AS point", "key AS filter")


def _assign_tiles(
    points: DataFrame, point_filters: DataFrame, tile_rows: int
) -> DataFrame:
    """Return one row per point and tile. Filters with the same set of points share a bucket."""
    filter_buckets = point_filters.groupBy("filter").agg(
        count("*").alias("size"), bit_xor(xxhash64("point")).alias("bucket")
    )
    point_buckets = (
        lookup_join(
            point_filters,
            filter_buckets.filter("size > 1"),
            "filter",
            salt_by="point",
            how="inner",
        )
        .withColumn("blocks", ceil(col("size") / tile_rows))
        .groupBy("point")
        .agg(collect_set(struct("bucket", "blocks")).alias("places"))
    )
    return (
        points.join(force_shuffle_join(point_buckets), "point")
        .select("*", col("places.bucket").alias("buckets"), inline("places"))
        .withColumn("block", pmod(xxhash64("digest"), "blocks"))
        .withColumn("met", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .drop("digest", "check", "places", "blocks", "met")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign sorted batches on tile boundaries. Most tiles are too small for a batch each."""
    pending_tile = None
    for batch in filter(len, batches):
        combined = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        key_changes = [is_run_start(combined[name].to_numpy()) for name in _TILE_KEY]
        tile_starts = np.flatnonzero(np.any(key_changes, axis=0)).tolist()
        if tile_starts[-1]:
            yield combined[: tile_starts[-1]], tile_starts
        pending_tile = combined[tile_starts[-1] :]
    if pending_tile is not None:
        yield pending_tile, [0, len(pending_tile)]


def _verify(
    batch: pa.RecordBatch, tile_offsets: list[int], min_cosine: float
) -> pa.RecordBatch:
    """Compare each tile's two blocks, counting a pair only in the lowest bucket it shares."""
    bucket, low, high, block, copies, ids = (
        batch[name].to_numpy() for name in (*_TILE_KEY, "block", "copies", "first_id")
    )
    normalized, offsets = _unit_vectors(batch["embedding"])
    link_counts = np.zeros(len(batch), np.int64)
    labels = np.arange(len(batch))
    for start, end in pairwise(tile_offsets):
        vectors = normalized[offsets[start] : offsets[end]].reshape(end - start, -1)
        left, right = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        is_match = vectors[left] @ vectors[right].T >= min_cosine
        if low[start] == high[start]:
            is_match &= left[:, None] < right
        left_idx, right_idx = np.nonzero(is_match)
        if len(left_idx):
            labels[start:end] = start + local_components(
                end - start, left[left_idx], right[right_idx]
            )
            membership = _lower_bucket_membership(
                batch["buckets"][start:end], bucket[start]
            )
            is_match &= membership[left] @ membership[right].T == 0
            link_counts[start + left] += is_match @ copies[start + right]
            link_counts[start + right] += copies[start + left] @ is_match
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    columns = {
        "point": batch["point"],
        "first_id": ids,
        "root": roots[labels],
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _lower_bucket_membership(buckets: pa.ListArray, bucket: int) -> np.ndarray:
    """Return a 0/1 (point, bucket) matrix for buckets below ``bucket`` that hold multiple points."""
    bucket_ids = buckets.flatten().to_numpy()
    row_idx = get_parent_indices(buckets)
    unique_ids, col_idx, counts = np.unique(
        bucket_ids, return_inverse=True, return_counts=True
    )
    is_relevant = (unique_ids < bucket) & (counts > 1)
    matrix = np.zeros((len(buckets), np.count_nonzero(is_relevant)), np.float32)
    matrix[
        row_idx[is_relevant[col_idx]],
        np.cumsum(is_relevant)[col_idx[is_relevant[col_idx]]] - 1,
    ] = 1
    return matrix


def _unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize vectors without overflow or underflow, returning flat values and offsets."""
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    dims = vectors.value_lengths()
    offsets = lengths_to_offsets(dims.to_numpy())
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), dims)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), dims),
        offsets,
    )
