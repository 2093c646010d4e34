"""Deterministic splits of the labelled messages: random, stratified, and contiguous folds."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.functions.expressions import deterministic_uniform
from aidsift.operators.balancing import ClassCounts
from aidsift.operators.joins import find_hot_keys, lookup_join
from aidsift.operators.ordering import add_row_index, add_running_totals

TEST_SHARE = 0.2
SEED = 42

_SETS_PER_TASK = 20_000
_BALANCING_PASSES = 4
_BYTES_PER_QUOTA = 48


def is_test_row(key: str, test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Flag a row as test with probability ``test_share``, based only on its key and the seed."""
    return deterministic_uniform(seed, key) < test_share


def split_name(is_test: Column) -> Column:
    """Return the ``split`` column: "test" or "train"."""
    return when(is_test, "test").otherwise("train").alias("split")


def assign_folds(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``row_index`` and ``fold``: 0 for the first half, rounded up, and 1 for the rest."""
    indexed, count = add_row_index(df, order_col)
    return indexed.withColumn(
        "fold", (col("row_index") >= (count + 1) // 2).cast("int")
    )


def stratified_split(
    df: DataFrame,
    key: str,
    labels: Sequence[str],
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each ``key`` a ``split``, preserving each label's proportion in train and test.

    Each label combination contributes ``test_share`` of its rows to the test set. That quota is
    rarely an integer, so quotas are rounded up or down such that the errors cancel for each label.
    """
    df = materialize(
        df.select(
            key,
            "labels",
            array_join("labels", ";").alias("label_set"),
            xxhash64(lit(seed), key).alias("draw"),
            lit(1).alias("rows"),
        )
    )
    set_counts = materialize(df.groupBy("label_set").count())
    quota_bytes = octet_length("label_set") + _BYTES_PER_QUOTA
    num_sets, size_bytes = set_counts.agg(F.count("*"), F.sum(quota_bytes)).first()
    num_buckets = math.ceil(num_sets / _SETS_PER_TASK) or 1
    class_counts = ClassCounts.of(df, labels)

    def compute_bucket_quotas(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute_test_quotas(pdf, class_counts, test_share)

    by_bucket = set_counts.groupBy(pmod(F.hash("label_set"), lit(num_buckets)))
    quotas = by_bucket.applyInPandas(
        compute_bucket_quotas, "label_set string, quota bigint"
    )
    ranked = add_running_totals(df, ["label_set"], "draw", ["rows"])
    hot_keys = find_hot_keys(df, "label_set")
    joined = lookup_join(
        ranked, quotas, "label_set", salt_by=key, hot=hot_keys, lookup_bytes=size_bytes
    )
    return joined.select(key, split_name(col("rows_before") < col("quota")))


def _compute_test_quotas(
    set_counts: pd.DataFrame, class_counts: ClassCounts, test_share: float
) -> pd.DataFrame:
    """Greedily round each label set's quota to minimize squared error, relative to label frequency.

    Unvisited sets keep their fractional quota, so even the first pass outperforms random rounding.
    """
    set_counts = set_counts.sort_values("label_set")
    label_index = {label: i for i, label in enumerate(class_counts.labels)}
    # Index -1 tracks the total across all rows.
    indexes_by_set = [
        [label_index[n] for n in s.split(";") if n in label_index] + [-1]
        for s in set_counts.label_set
    ]
    weights = 1 / np.maximum(
        [*map(class_counts.carriers.get, class_counts.labels), class_counts.rows], 1
    )
    exact_quotas = set_counts["count"].to_numpy() * test_share
    quotas = exact_quotas.copy()
    errors = np.zeros(len(weights))
    for _ in range(_BALANCING_PASSES):
        for i, indexes in enumerate(indexes_by_set):
            target = (
                quotas[i] - errors[indexes] @ weights[indexes] / weights[indexes].sum()
            )
            rounded = min(
                math.floor(exact_quotas[i]),
                math.ceil(exact_quotas[i]),
                key=lambda n: abs(n - target),
            )
            errors[indexes] += rounded - quotas[i]
            quotas[i] = rounded
    return pd.DataFrame(
        {"label_set": set_counts.label_set, "quota": quotas.astype(np.int64)}
    )
