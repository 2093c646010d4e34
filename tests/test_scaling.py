"""Tests for the utilities that handle data skew, bound resource use and tolerate executor loss."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_seconds,
)

from aidsift import cluster
from aidsift.functions.expressions import (
    make_constant_lookup,
    deterministic_uniform,
    utc_date,
    utc_hour,
)
from aidsift.operators.joins import MAX_BROADCAST_BYTES, find_hot_keys, lookup_join
from aidsift.operators.labels import current_labels
from aidsift.operators.ordering import (
    add_row_index,
    compute_range_boundaries,
    add_running_totals,
)
from aidsift.queries import evaluation, features, labels, text
from aidsift.sources import dictionaries, schemas
from tests.support import physical_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one id and a third have a null id."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS id"
    return spark.range(60_000).selectExpr("id AS seq", key_expr)


def test_detects_hot_keys(skewed):
    assert find_hot_keys(skewed, "id") == {7: pytest.approx(1 / 3, abs=0.1)}


def test_salting_scales_with_key_frequency(spark):
    df = spark.range(4000).selectExpr("id AS seq", "id % 2 AS id")
    joined_df = lookup_join(
        df, spark.range(2), "id", salt_by="seq", hot={0: 0.5, 1: 0.01}
    )
    partitions_per_key = Counter(
        row.id for row in set(joined_df.select("id", spark_partition_id()).collect())
    )
    assert partitions_per_key[0] > 4 and partitions_per_key[1] <= 2


def test_lookup_join_salts_hot_and_null_keys_and_preserves_rows(spark, skewed):
    lookup_df = spark.range(0, 60_000, 7).selectExpr("id", "-id AS value")
    joined_df = lookup_join(skewed, lookup_df, "id", salt_by="seq")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.seq for row in rows) == list(range(60_000))
    assert all(
        r.value == (-r.id if r.id is not None and r.id % 7 == 0 else None) for r in rows
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_lookup_is_broadcast_only_when_size_is_known_and_within_limit(spark, skewed):
    def is_broadcast(size_bytes):
        joined_df = lookup_join(
            skewed, spark.range(9), "id", salt_by="seq", lookup_bytes=size_bytes
        )
        return "Broadcast" in physical_plan(joined_df)

    assert is_broadcast(72)
    assert not is_broadcast(None)
    assert not is_broadcast(MAX_BROADCAST_BYTES + 1)


def test_row_index_follows_sort_order_despite_outliers(spark):
    keys = [*range(0, 3000, 3), -(2**63), *range(2**62, 2**62 + 50), 2**63 - 1]
    random.Random(1).shuffle(keys)
    indexed_df, count = add_row_index(
        spark.createDataFrame(zip(keys), "key bigint"), "key"
    )
    assert count == len(keys)
    assert dict(indexed_df.collect()) == {key: i for i, key in enumerate(sorted(keys))}
    assert "SinglePartition" not in physical_plan(indexed_df)


def test_row_index_balances_partitions_in_one_shuffle(spark):
    num_partitions = cluster.get_target_partitions(spark)
    keys_df = spark.range(0, 3 * 640 * num_partitions, 3)
    indexed_df, _ = add_row_index(
        keys_df, "id", evenly=True, sample=keys_df.filter("id % 30 = 0")
    )
    assert physical_plan(indexed_df).count(") Exchange") == 1
    rows = indexed_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.id == 3 * row.row_index for row in rows)
    assert Counter(row.task for row in rows) == dict.fromkeys(
        range(num_partitions), 640
    )


@pytest.mark.parametrize("sampled", ["false", "id > 400"], ids=["empty", "lopsided"])
def test_row_index_does_not_depend_on_sample(spark, sampled):
    df = spark.range(600, 0, -2)
    indexed_df, count = add_row_index(df, "id", evenly=True, sample=df.filter(sampled))
    assert count == 300
    assert dict(indexed_df.collect()) == {
        key: key // 2 - 1 for key in range(600, 0, -2)
    }


@pytest.mark.parametrize("splits", [1, 100])
def test_range_boundaries_are_few_and_balanced_for_any_input_partitioning(
    spark, splits
):
    boundaries = compute_range_boundaries(spark.range(0, 1_000_000, 1, splits), "id")
    assert 20 < len(boundaries) < 45
    assert (
        max(high - low for low, high in zip([0, *boundaries], [*boundaries, 1_000_000]))
        < 1_000_000 / 8
    )


def test_running_totals_match_naive_sum(spark):
    rng = random.Random(2)
    sort_keys = [rng.gauss(0, 1) for _ in range(400)] + [float("inf"), float("-inf")]
    rows = [(rng.choice("aaab"), sort_key, rng.randrange(5)) for sort_key in sort_keys]
    df = spark.createDataFrame(rows, "g string, place double, n bigint")
    for row in add_running_totals(df, ["g"], "place", ["n"]).collect():
        assert row.n_before == sum(
            n for g, place, n in rows if g == row.g and place < row.place
        )
        assert row.n_total == sum(n for g, _, n in rows if g == row.g)


def test_constant_lookup_maps_known_keys_and_returns_null_otherwise(spark):
    entries = {f"wörd {n}": n for n in range(500)} | {"": -1, "'\"\\": -2}
    keys_df = spark.createDataFrame(zip([*entries, "other", None]), "key string")
    actual = dict(
        keys_df.select(
            "key", make_constant_lookup(entries, "int")(col("key"))
        ).collect()
    )
    assert actual == entries | {"other": None, None: None}


def test_deterministic_uniform_does_not_depend_on_partitioning(spark):
    def generate_values(num_partitions):
        return dict(
            spark.range(0, 2000, 1, num_partitions)
            .select("id", deterministic_uniform(1, "id"))
            .collect()
        )

    assert generate_values(1) == generate_values(7)
    assert sum(value < 0.2 for value in generate_values(1).values()) == pytest.approx(
        400, abs=60
    )


def test_utc_hour_and_date_ignore_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        timestamp = timestamp_micros(lit(-1))
        columns = unix_seconds(utc_hour(timestamp)), utc_date(timestamp)
        hour, day = spark.range(1).select(*columns).first()
    assert (hour, str(day)) == (-3600, "1969-12-31")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(cluster.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(cluster.TooManyRowsError, match="more than 3 rows"):
        cluster.collect_bounded(spark.range(4), 3, "rows")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        text.clean_and_stem,
        text.lemma_tokens,
        text.sentence_first_tags,
        text.starting_verb_feature,
        text.ngram_counts,
        text.top_terms,
        text.top_terms_by_label,
        text.approx_frequent_terms,
        text.approx_vocabulary_size,
        features.featurize_inbox,
    ],
)
def test_text_is_cleaned_and_stemmed_once(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("translate(") == 1
    assert plan.count("_stem_batches(") == 1
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        labels.label_percentage,
        labels.label_share_by_genre,
        labels.labels_long,
        evaluation.quality_by_genre,
    ],
)
def test_unbounded_tables_are_column_pruned_and_not_broadcast(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan
    assert "original" not in plan


@pytest.mark.parametrize(
    "query", [text.lemma_tokens, text.sentence_first_tags, text.starting_verb_feature]
)
def test_oversized_dictionaries_fall_back_to_join(spark, small_dir, monkeypatch, query):
    in_memory_df = query(spark, small_dir)
    monkeypatch.setattr(dictionaries, "MAX_DICTIONARY_WORDS", 1000)
    joined_df = query(spark, small_dir)
    assert "Join" in physical_plan(joined_df) and "Join" not in physical_plan(
        in_memory_df
    )
    assert joined_df.dtypes == in_memory_df.dtypes
    assert sorted(joined_df.collect()) == sorted(in_memory_df.collect())


def test_current_labels_does_not_sort_or_shuffle_raw_category_strings(spark):
    rows = [(1, 7, "water-1;meals-0"), (2, 7, "water-0;meals-1"), (3, 7, None)]
    rows += [(4, 8, "water-1"), (5, 8, "water-0"), (6, None, "water-1")]
    current_df = current_labels(spark.createDataFrame(rows, schemas.CATEGORIES))
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\n(Input .*)", physical_plan(current_df)
    )
    assert shuffle_and_sort_inputs and not any(
        "categories" in columns for columns in shuffle_and_sort_inputs
    )
    assert sorted(current_df.collect()) == [(7, 2, ["meals"]), (8, 5, [])]
