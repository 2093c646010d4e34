"""Tests for random splits and class-balanced sampling."""

import math
import random
from collections import defaultdict

import pytest

from aidsift.operators.balancing import ClassCounts
from aidsift.operators.splits import stratified_split
from tests.support import labelled_rows, physical_plan


def compute_split_deviations(
    labels: dict[int, list[str]], split: dict[int, str]
) -> list[tuple[float, int]]:
    """Return (absolute deviation of the test count from 20%, row count) per label and overall."""
    assert split.keys() == labels.keys()
    splits_by_label = defaultdict(list)
    for key, label_names in labels.items():
        for label in [*label_names, None]:
            splits_by_label[label].append(split[key])
    return [
        (abs(splits.count("test") - len(splits) / 5), len(splits))
        for splits in splits_by_label.values()
    ]


@pytest.mark.parametrize(
    "sets_per_task", [20_000, 200], ids=["one_group", "eight_groups"]
)
def test_stratified_split_handles_unique_label_sets_and_ignores_row_order(
    spark, monkeypatch, sets_per_task
):
    monkeypatch.setattr("aidsift.operators.splits._SETS_PER_TASK", sets_per_task)
    rng = random.Random(4)
    label_names = [f"label_{n:02d}" for n in range(60)]
    labels = {key: sorted(rng.sample(label_names, 12)) for key in range(1500)}
    df = spark.createDataFrame(labels.items(), "key bigint, labels array<string>")
    split = dict(stratified_split(df, "key", label_names).collect())
    assert all(
        deviation <= 2 + math.sqrt(size) / 2
        for deviation, size in compute_split_deviations(labels, split)
    )
    assert split == dict(
        stratified_split(df.repartition(3), "key", label_names).collect()
    )


def test_class_counts_aggregate_label_sets_before_exploding(spark, monkeypatch):
    label_sets = [["meals", "water"]] * 3 + [["water", "water", "unlisted"], []]
    labels_df = spark.createDataFrame(zip(label_sets), "labels array<string>")
    plans = []
    original_collect = type(labels_df).collect

    def collect_spy(df):
        plans.append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(labels_df), "collect", collect_spy)
    counts = ClassCounts.of(labels_df, ["cash", "meals", "water"])
    assert counts == ClassCounts(5, {"cash": 0, "meals": 3, "water": 4})
    assert plans[0].index(") HashAggregate") < plans[0].index(") Generate")
