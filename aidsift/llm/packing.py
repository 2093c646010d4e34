"""Pack documents into training sequences of several allowed lengths with minimal padding.

Only documents that exceed the maximum sequence length are split. The pieces are hash-partitioned
into shards of bounded size, and each shard is packed with best-fit decreasing. A shard wastes at
most a few trailing bins, so the result is as dense as packing the whole dataset at once.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from aidsift.cluster import materialize, get_target_partitions
from aidsift.llm.corpus import join_as_struct

_PIECE_KEY = ("doc_id", "n_tokens", "copy", "start")


def compute_training_costs(
    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 256,
    attention_scale: float = 16384,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: overhead + length + attention."""
    return {size: overhead + size + size**2 / attention_scale for size in capacities}


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to bins with the capacities in ``costs``.

    Returns one row per piece: ``doc_id``, ``copy``, ``n_tokens``, the piece's ``start`` and
    ``length`` in the document, and its ``bin_id``, ``bin_offset`` and ``capacity``. The result
    is independent of partitioning: ties between pieces of equal length are broken by id.

    Every token is assigned exactly once. A document with a null, zero or negative token count
    produces one piece of length 0 with no bin. Rows with the same id and count, including null
    ids, are all packed and distinguished by ``copy``. Empty input returns no rows, and other
    columns are ignored.
    """
    costs = dict(sorted((costs or compute_training_costs()).items()))
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    counts_df = materialize(lengths_df.select(col("doc_id").cast("bigint"), n_tokens))
    (approx_pieces,) = counts_df.selectExpr(
        f"sum(n_tokens DIV {max(costs)} + 1)"
    ).first()
    pieces_df = _pieces(counts_df, max(costs))
    num_shards = math.ceil((approx_pieces or 1) / shard_pieces)

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [("length", "descending")] + [
            (name, "ascending") for name in _PIECE_KEY
        ]
        shard = shard.sort_by(sort_keys)
        sizes = shard["length"].to_numpy()
        bin_ids, offsets, capacities = pack_best_fit(sizes[sizes > 0].tolist(), costs)
        null_padding = pa.nulls(len(sizes) - len(bin_ids), pa.int64())
        assignments = (
            bin_ids * num_shards + shard["shard"][0].as_py(),
            offsets,
            capacities[bin_ids],
        )
        shard = shard.drop_columns("shard")
        for name, values in zip(("bin_id", "bin_offset", "capacity"), assignments):
            shard = shard.append_column(
                name, pa.concat_arrays([pa.array(values), null_padding])
            )
        return shard

    columns = (*pieces_df.columns, "bin_id", "bin_offset", "capacity")
    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64(*_PIECE_KEY), lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(
        pack_shard, ", ".join(f"{c} bigint" for c in columns)
    )


def build_sequences(
    docs: DataFrame, pad_id: int, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Pack documents (``doc_id``, ``token_ids``) into padded training sequences.

    Returns one row per sequence: ``bin_id``, its ``token_ids`` padded to its ``capacity``, and its
    ordered ``pieces`` (``doc_id``, ``start``, ``length``), which define the attention boundaries.
    Tokens are shuffled per piece, so tasks collect individual sequences rather than full documents.

    Each row's tokens are packed exactly once, including duplicate rows and null ids. Null or empty
    token lists and empty input produce no rows. Pieces of equal length are packed in input order.
    Other columns are ignored.
    """
    costs = costs or compute_training_costs()
    max_length = max(costs)
    tokens_df = docs.select("doc_id", "token_ids").filter("size(token_ids) > 0")
    tokens_df = materialize(tokens_df.withColumn("row", monotonically_increasing_id()))
    assignments_df = pack_documents(
        tokens_df.selectExpr("row AS doc_id", "size(token_ids) AS n_tokens"), costs
    )

    def slice_piece(start: Column) -> Column:
        return struct(
            start.alias("start"),
            F.slice("token_ids", start + 1, max_length).alias("ids"),
        )

    starts = sequence(lit(0), F.size("token_ids") - 1, lit(max_length))
    pieces_df = tokens_df.select(
        "row", "doc_id", inline(transform(starts, slice_piece))
    )
    joined_df = join_as_struct(
        pieces_df, assignments_df, "place", doc_id=col("row"), start=col("start")
    )
    part = struct(
        "place.bin_offset", expr("struct(doc_id, start, place.length) piece"), "ids"
    )
    bins_df = joined_df.groupBy("place.bin_id", "place.capacity").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum("place.length").alias("filled"),
    )
    padding = array_repeat(lit(pad_id), expr("int(capacity - filled)"))
    token_ids = concat(flatten("parts.ids"), padding).alias("token_ids")
    return bins_df.select(
        "bin_id", "capacity", token_ids, col("parts.piece").alias("pieces")
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's bin and offset, and each bin's capacity.

    Each piece is assigned to the open bin, of any capacity, that leaves the least free space. If
    none fits, a new bin is opened with the lowest cost per token it could hold, given the tokens
    remaining. Finally, each bin is downsized to the cheapest capacity that fits its contents.
    """
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_loads, bin_ids, offsets, remaining_tokens = [], [], [], sum(sizes)
    for size in sizes:
        best_fit_idx = bisect.bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            free_space = min(
                (c for c in costs if c >= size),
                key=lambda c: costs[c] / min(c, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities = [
        min((c for c in costs if c >= load), key=costs.get) for load in bin_loads
    ]
    return tuple(
        np.array(values, np.int64) for values in (bin_ids, offsets, capacities)
    )


def _pieces(counts_df: DataFrame, max_length: int) -> DataFrame:
    """Split each document into pieces of ``max_length`` tokens plus a remainder."""
    starts = sequence(lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(max_length))
    return (
        _add_copy_index(counts_df)
        .select("doc_id", "copy", "n_tokens", explode(starts).alias("start"))
        .withColumn("length", least(col("n_tokens") - col("start"), lit(max_length)))
    )


def _add_copy_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 as ``copy``, windowing over per-partition counts to avoid skew."""
    counts_df = df.groupBy(*df.columns, spark_partition_id().alias("part")).count()
    running_total = F.sum("count").over(Window.partitionBy(*df.columns).orderBy("part"))
    return (
        counts_df.withColumn("through", running_total)
        .repartition(get_target_partitions(df.sparkSession), *df.columns, "through")
        .selectExpr(
            *df.columns, "explode(sequence(through - count, through - 1)) AS copy"
        )
    )
