"""Row numbers and running totals that never shuffle a whole table or group into one partition.

The order column is split into ranges of roughly equal size. Each range is sorted independently
and offset by the total of the preceding ranges. The range boundaries are literals in the query
plan, so partitioning is deterministic across task retries.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, row_number

from aidsift.cluster import materialize, get_target_partitions
from aidsift.functions.expressions import constant_array
from aidsift.operators.joins import force_shuffle_join

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16


def add_row_index(
    df: DataFrame,
    order_col: str,
    *tiebreakers: str,
    name: str = "row_index",
    evenly: bool = False,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Add a zero-based row index ordered by a numeric column; also return the row count.

    ``order_col`` and ``tiebreakers`` together must uniquely identify each row. Ranges are
    hash-partitioned, which can give some tasks twice their share or more. For large rows, set
    ``evenly`` to assign ranges round-robin instead. Passing a materialized ``sample`` for computing
    the range boundaries saves two scans of ``df`` and produces the same indexes.
    """
    bucketed = _add_range_id(df, order_col, sample)
    offsets = _compute_range_offsets(bucketed)
    if evenly:
        bucketed = bucketed.repartitionById(
            get_target_partitions(df.sparkSession), "_range"
        )
    return (
        _add_index_from_offsets(bucketed, offsets, [order_col, *tiebreakers], name),
        offsets[-1],
    )


def add_row_index_by_name(df: DataFrame, name_col: str) -> tuple[DataFrame, int]:
    """Like ``add_row_index``, but in the code point order of a unique string column."""
    # The first six bytes of a string, read as an integer, give an order-preserving sort prefix.
    prefix_expr = f"bigint(conv(rpad(hex({name_col}), 12, '0'), 16, 10)) AS initials"
    indexed, count = add_row_index(
        materialize(df.selectExpr("*", prefix_expr)), "initials", name_col
    )
    return indexed.drop("initials"), count


def get_keys_at_indexes(
    df: DataFrame, key: str, indexes: Sequence[int]
) -> dict[int, tuple[int, int]]:
    """Map each index to its position (modulo the row count) and the unique ``key`` at that position.

    Only the ranges containing those positions are sorted. The result is empty if ``df`` is empty.
    """
    bucketed = _add_range_id(df.select(key), key)
    offsets = _compute_range_offsets(bucketed)
    positions = {index: index % offsets[-1] for index in indexes if offsets[-1]}
    range_filter = col("_range").isin(
        [bisect_right(offsets, pos) - 1 for pos in positions.values()]
    )
    indexed = _add_index_from_offsets(
        bucketed.filter(range_filter), offsets, [key], "place"
    ).select("place", key)
    keys = dict(indexed.filter(col("place").isin(list(positions.values()))).collect())
    return {index: (pos, keys[pos]) for index, pos in positions.items()}


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total`` for each column in ``value_cols``.

    The first is the group's exclusive running sum by ``order_col``, the second is the group total.
    Group and order columns must not be null. ``df`` is scanned several times, so it should be
    cheap to read.
    """
    keys = [*group_cols, "_range"]
    bucketed = _add_range_id(df, order_col)
    group_window = Window.partitionBy(*group_cols)
    range_sums = bucketed.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_cols))
    offsets = range_sums.select(
        *keys,
        *(
            _exclusive_running_sum(c, group_window.orderBy("_range")).alias(
                f"{c}_before"
            )
            for c in value_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
    )
    range_window = Window.partitionBy(*keys).orderBy(order_col)
    running_sums = {
        f"{c}_before": col(f"{c}_before") + _exclusive_running_sum(c, range_window)
        for c in value_cols
    }
    return (
        bucketed.join(force_shuffle_join(offsets), keys)
        .withColumns(running_sums)
        .drop("_range")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in ``rank_col``.

    For ``n`` up to 1000, Spark prunes each group before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def _exclusive_running_sum(value_col: str, window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - col(value_col)


def _compute_range_offsets(bucketed: DataFrame) -> list[int]:
    """Return the starting row offset of each range, followed by the total row count."""
    sizes = dict(bucketed.groupBy("_range").count().collect())
    return list(
        accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    )


def _add_index_from_offsets(
    bucketed: DataFrame, offsets: list[int], order_cols: Sequence[str], name: str
) -> DataFrame:
    local_index = (
        row_number().over(Window.partitionBy("_range").orderBy(*order_cols)) - 1
    )
    global_index = get(constant_array(offsets, "bigint"), col("_range")) + local_index
    return bucketed.withColumn(name, global_index).drop("_range")


def compute_range_boundaries(df: DataFrame, order_col: str) -> list[float]:
    """Compute boundaries that split the rows into roughly equal ranges, a few per task.

    They come from a sample whose size depends only on the number of ranges, not on the row count
    or input splits. They affect only partitioning, never the result.
    """
    sample_size = (
        _SAMPLES_PER_RANGE * _RANGES_PER_TASK * get_target_partitions(df.sparkSession)
    )
    values = df.selectExpr(f"double({order_col})")
    sample = (
        values.sample(sample_size / max(values.count(), sample_size), seed=0)
        .dropna()
        .toArrow()
    )
    return sorted(
        set(sorted(sample[0].to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    )


def _add_range_id(
    df: DataFrame, order_col: str, sample: DataFrame | None = None
) -> DataFrame:
    """Add ``_range``: the number of boundaries at or below the row's value, found by binary search."""
    boundaries = compute_range_boundaries(df if sample is None else sample, order_col)
    bucketed = df.withColumns(
        {"_cuts": constant_array(boundaries, "double"), "_range": lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        step_expr = (
            f"if(get(_cuts, _range + {2**bit - 1}) <= double({order_col}), {2**bit}, 0)"
        )
        bucketed = bucketed.withColumn("_range", expr(f"_range + {step_expr}"))
    return bucketed.drop("_cuts")
