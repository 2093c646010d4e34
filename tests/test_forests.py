"""Tests for multi-label random forests and linear models on small synthetic vectors."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from aidsift.models.features import VECTOR_TYPE
from aidsift.models.forests import ForestSettings, LabelForests
from aidsift.models.tree_votes import Tree, predict_probabilities
from aidsift.operators.balancing import ClassCounts, sample_per_label
from tests.support import counting_jobs, micro_f1

LABELS = ["absent", "always", "both", "large", "never", "noisy"]
NUM_FEATURES = 30
SETTINGS = ForestSettings(trees=12, min_split=2, bins=8, max_class_rows=None)
SCHEMA = f"key bigint, labels array<string>, features {VECTOR_TYPE}"


def make_synthetic_row(key: int) -> tuple:
    rng = random.Random(key)
    vector = {
        index: rng.choice([0.1, 0.2, 0.9]) for index in range(30) if rng.random() < 0.3
    }
    rules = {
        "absent": 0 not in vector,
        "always": True,
        "both": 1 in vector and 2 in vector,
        "large": vector.get(3, 0) > 0.5,
        "noisy": rng.random() < (0.35 if 4 in vector else 0.02),
    }
    return (
        key,
        [label for label, matches in rules.items() if matches],
        list(vector.items()),
    )


def table(spark, keys):
    return spark.createDataFrame(
        [make_synthetic_row(key) for key in keys], SCHEMA
    ).cache()


def fit(
    df,
    settings=SETTINGS,
    labels=LABELS,
    size=NUM_FEATURES,
    balanced=False,
    chained=False,
):
    counts = ClassCounts.of(df, labels)
    weights = {label: counts.weights(label) for label in labels if balanced}
    examples = sample_per_label(
        df, "key", counts.rates_within(settings.max_class_rows), weights
    )
    return LabelForests.fit(examples, labels, size, settings, chained)


def dump_trees_by_label(model: LabelForests) -> dict[str, list[str]]:
    return {
        label: f.toDebugString.splitlines()[1:] for label, f in model.forests.items()
    }


@pytest.fixture(scope="module")
def train(spark):
    return table(spark, range(700))


@pytest.fixture(scope="module")
def held_out(spark):
    return table(spark, range(1000, 1200))


@pytest.fixture(scope="module")
def model(train):
    return fit(train)


def test_learns_absence_conjunction_threshold_and_constant_rules(model, held_out):
    for row in model.predict(held_out).collect():
        assert set(row.predicted) - {"noisy"} == set(row.labels) - {"noisy"}


def test_scores_match_per_label_forest_probabilities(model, held_out):
    for row in model.score(held_out).take(5):
        vector = SparseVector(NUM_FEATURES, make_synthetic_row(row.key)[2])
        for label, forest in model.forests.items():
            assert (
                row.scores[LABELS.index(label)] == forest.predictProbability(vector)[1]
            )


def test_forests_do_not_depend_on_partitioning_or_row_order(model, train):
    refitted = fit(train.repartition(3).sortWithinPartitions(desc("key")))
    assert dump_trees_by_label(refitted) == dump_trees_by_label(model)


def test_single_class_label_gets_constant_score(spark, held_out):
    forests = fit(table(spark, [1]), labels=["always", "never"])
    assert forests.score(held_out).select("scores").distinct().collect() == [
        ([1.0, 0.0],)
    ]


def test_predict_works_after_session_uses_observation(spark, model, held_out):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len(model.predict(held_out).collect()) == 200


def test_forest_is_independent_of_other_labels(model, train):
    assert (
        dump_trees_by_label(fit(train, labels=["noisy"]))["noisy"]
        == dump_trees_by_label(model)["noisy"]
    )


def test_nodes_smaller_than_min_split_are_not_split(spark):
    df = table(spark, range(40))
    low_min_model, high_min_model = (
        fit(df, replace(SETTINGS, min_split=n), ["absent"]) for n in (3, 80)
    )
    assert high_min_model.forests["absent"].totalNumNodes == SETTINGS.trees
    assert low_min_model.forests["absent"].totalNumNodes > SETTINGS.trees


def test_class_weights_improve_rare_label_recall(train, held_out):
    def count_true_positives(balanced):
        forests = fit(train, replace(SETTINGS, depth=3), ["noisy"], balanced=balanced)
        return (
            forests.predict(held_out)
            .filter("arrays_overlap(labels, predicted)")
            .count()
        )

    assert count_true_positives(balanced=True) > count_true_positives(balanced=False)


def test_downsampled_weights_sum_to_original_class_size(train):
    counts = ClassCounts.of(train, ["both"])
    sample_by_class = sample_per_label(train, "key", counts.rates_within(150)).groupBy(
        "y"
    )
    negatives, positives = sorted(
        sample_by_class.agg(count("*"), F.sum("weight")).collect()
    )
    assert positives[1:] == (counts.carriers["both"],) * 2
    assert negatives[1:] == pytest.approx((150, counts.class_rows("both")[0]), rel=0.2)


def test_learns_label_that_depends_on_hundreds_of_terms(spark):
    def make_row(key):
        rng = random.Random(key)
        terms = {
            *rng.sample(range(key % 2, 600, 2), 6),
            *rng.sample(range(600, 1000), 6),
        }
        return key, ["odd"] * (key % 2), [(term, 0.2) for term in sorted(terms)]

    df = spark.createDataFrame(map(make_row, range(1700)), SCHEMA)
    wide_model = fit(
        df.filter("key >= 200"), ForestSettings(depth=25, candidates=50), ["odd"], 1000
    )
    assert sum(wide_model.forests["odd"].featureImportances.indices < 600) > 300
    predictions = wide_model.predict(df.filter("key < 200")).collect()
    assert micro_f1([(row.labels, row.predicted) for row in predictions]) > 0.85


def test_classifier_chain_trains_on_earlier_labels_and_uses_own_predictions(
    train, held_out
):
    copy_label_expr = (
        "if(array_contains(labels, 'both'), array_append(labels, 'copy'), labels)"
    )
    df = train.withColumn("labels", expr(copy_label_expr))
    chain = fit(df, labels=["absent", "always", "both", "copy"], chained=True)
    assert [forest.numFeatures - NUM_FEATURES for forest in chain.forests.values()] == [
        0,
        2,
        3,
    ]
    assert (
        chain.forests["copy"].featureImportances.toArray().argmax() == NUM_FEATURES + 2
    )
    for row in chain.predict(held_out.withColumnRenamed("labels", "actual")).collect():
        assert (
            ("copy" in row.predicted)
            == ("both" in row.predicted)
            == ("both" in row.actual)
        )


def test_predict_applies_all_forests_in_one_arrow_pass(model, held_out, capsys):
    model.predict(held_out).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_scores_match_mllib_for_negative_values_and_empty_vectors(spark):
    def make_row(key):
        rng = random.Random(key)
        vector = {
            i: rng.choice([-2.0, -0.5, 0.0, 1.5])
            for i in range(6)
            if rng.random() < 0.4
        }
        return (
            key,
            ["low"] * (sum(vector.values()) + rng.random() < 0),
            list(vector.items()),
        )

    df = spark.createDataFrame(map(make_row, range(300)), SCHEMA)
    forests = fit(df, labels=["low"], size=6)
    for key, _, scores in forests.score(df.filter("key < 80")).collect():
        vector = SparseVector(6, make_row(key)[2])
        assert scores == [forests.forests["low"].predictProbability(vector)[1]]


def test_saved_forests_load_in_one_scan_and_can_be_saved_again(
    spark, model, held_out, tmp_path
):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    metadata = model.save(spark, first_path)
    with counting_jobs(spark) as jobs:
        loaded = LabelForests.load(spark, first_path, metadata)
    assert len(jobs) < len(model.forests)
    reloaded = LabelForests.load(spark, second_path, loaded.save(spark, second_path))
    expected = model.score(held_out).collect()
    assert (
        loaded.score(held_out).collect()
        == reloaded.score(held_out).collect()
        == expected
    )
    assert dump_trees_by_label(reloaded) == dump_trees_by_label(model)


@pytest.mark.parametrize("chained", [False, True])
def test_fit_drops_features_absent_from_training_data(
    spark, train, held_out, tmp_path, chained
):
    sparse_features = expr(
        "transform(features, f -> (f.index * 1000 AS index, f.value AS value))"
    )
    train_df, test_df = (
        df.withColumn("features", sparse_features) for df in (train, held_out)
    )
    labels = ["absent", "both", "large"]
    wide_model = fit(train_df, labels=labels, size=1000 * NUM_FEATURES, chained=chained)
    feature_counts = [forest.numFeatures for forest in wide_model.forests.values()]
    assert feature_counts == [
        NUM_FEATURES + position * chained for position in range(3)
    ]
    loaded = LabelForests.load(
        spark, str(tmp_path), wide_model.save(spark, str(tmp_path))
    )
    assert loaded.score(test_df).collect() == wide_model.score(test_df).collect()
    for row in loaded.predict(test_df).collect():
        assert row.predicted == [label for label in labels if label in row.labels]


def test_identical_splits_are_evaluated_once_across_trees():
    requested_features = []
    leaf_probabilities = np.array([[1.0, 0.0], [0.0, 1.0]])

    def get_column(feature):
        requested_features.append(feature)
        return np.array([0, 2]), np.array([0.3, 0.9])

    trees = [
        Tree([(4, threshold, 0, 1)], leaf_probabilities)
        for threshold in (0.1, 0.5, 0.5, 0.5)
    ]
    assert predict_probabilities(trees, get_column, 3).tolist() == [0.25, 0.0, 1.0]
    assert requested_features == [4, 4]
