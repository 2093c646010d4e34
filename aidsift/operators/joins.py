"""Skew-resistant joins for data where one key accounts for a large fraction of the rows."""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from aidsift.cluster import get_target_partitions

# Maps each hot key to its fraction of all rows.
HotKeys = Mapping[Hashable, float]

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_KEY = 32
_SALTS_PER_TASK = 16
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5


def sample_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return a small random sample of the ``keys`` columns for estimating their distribution."""
    return df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)


def find_hot_keys(df: DataFrame, key: str, sample: DataFrame | None = None) -> HotKeys:
    """Find the keys that would fill at least half a shuffle partition (at most two per partition).

    Frequencies are estimated from a sample, which affects only partitioning, never the join
    result. Pass a materialized ``sample`` from ``sample_keys`` to avoid scanning ``df``.
    """
    max_keys = 2 * get_target_partitions(df.sparkSession)
    sample = sample_keys(df, key) if sample is None else sample
    counts = (
        sample.rollup(key)
        .agg(count("*").alias("rows"))
        .filter(col("rows") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("rows"))
        .take(max_keys + 1)
    )
    total = counts[0].rows if counts else 0
    return {
        r[key]: r.rows / total
        for r in counts
        if r[key] is not None and r.rows * max_keys >= total
    }


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    salt_by: Column | str,
    hot: HotKeys | None = None,
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one or a few rows per key, salting skewed keys.

    Rows with a hot or null key are salted by ``salt_by``, which should have high cardinality.
    Their lookup rows are replicated once per salt, and more frequent keys get more salts. Pass
    ``hot`` if the hot keys can be found more cheaply than by scanning ``df``. A broadcast join
    is used instead only if the caller passes the lookup's measured size as ``lookup_bytes`` and
    it is at most ``MAX_BROADCAST_BYTES``.
    """
    if lookup_bytes is not None and lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    num_partitions = get_target_partitions(df.sparkSession)
    num_salts = _salt_count(
        key,
        find_hot_keys(df, key) if hot is None else hot,
        _SALTS_PER_TASK * num_partitions,
    )
    # An explicit partition count prevents AQE coalescing; expensive text processing often follows.
    left = df.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    right = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    left, right = (
        side.repartition(num_partitions, key, "_salt") for side in (left, right)
    )
    return left.join(force_shuffle_join(right), [key, "_salt"], how).drop("_salt")


def semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Return the rows whose integer ``key`` occurs in ``keys_df``, which should be cheap to count."""
    distinct_keys = keys_df.select(key).distinct()
    size_bytes = keys_df.count() * _BYTES_PER_KEY
    return lookup_join(
        df, distinct_keys, key, salt_by=salt_by, how="semi", lookup_bytes=size_bytes
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the data is not broadcast.

    Spark estimates size from the compressed files, and label strings are 40x larger uncompressed.
    """
    return df.hint("merge")


def _salt_count(key: str, hot: HotKeys, total_salts: int) -> Column:
    """Return a key's share of ``total_salts``, rounded up to a power of two to keep the plan small."""
    keys_by_count = defaultdict(list)
    for value, share in hot.items():
        keys_by_count[2 ** max(math.ceil(math.log2(share * total_salts)), 0)].append(
            value
        )
    count_expr = when(col(key).isNull(), total_salts)
    for num_salts, values in keys_by_count.items():
        count_expr = count_expr.when(col(key).isin(values), num_salts)
    return count_expr.otherwise(1)
