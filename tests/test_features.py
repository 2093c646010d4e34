"""Tests for the vocabulary, feature vectors, pipeline stages and approximate term counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.ml import Pipeline, PipelineModel

from aidsift.models.features import (
    FeatureSettings,
    Vocabulary,
    select_terms,
    term_statistics,
)
from aidsift.models.stages import LemmaTokenizer, MessageCleaner, StartingVerbFlag
from aidsift.queries import features, text
from aidsift.queries.shared_sql import build_statement
from tests.support import assert_same_table, physical_plan, run_sql

ROWS = [
    (1, ["need", "water", "need", "water"], 1.0),
    (2, ["need", "tents"], 0.0),
    (3, [], 0.0),
    (4, ["need", "waterproof", "tents", "é"], 1.0),
]


@pytest.fixture
def analyzed(spark):
    return spark.createDataFrame(
        ROWS, "key bigint, tokens array<string>, verb_flag double"
    )


def collect_feature_vectors(vocabulary, df, settings):
    rows = vocabulary.vectorize(df, "key", settings).collect()
    return {row.key: dict(row.features) for row in rows}


def test_vector_contains_weighted_l2_normalized_counts_and_verb_flag(analyzed):
    settings = FeatureSettings(max_terms=3, text_weight=0.8, verb_weight=2.0)
    vocabulary = Vocabulary.fit(analyzed, settings)
    assert vocabulary.local_copy["term"].to_pylist() == ["need", "need water", "tents"]
    expected_weight = pytest.approx(0.8 / math.sqrt(2))
    vectors = collect_feature_vectors(vocabulary, analyzed, settings)
    assert vectors[1] == {0: expected_weight, 1: expected_weight, 3: 2.0}
    assert vectors[3] == {3: 0.0}


@pytest.mark.parametrize(("percent", "is_kept"), [(74, False), (75, True), (100, True)])
def test_max_document_frequency_is_inclusive(analyzed, percent, is_kept):
    vocabulary = Vocabulary.fit(analyzed, FeatureSettings(max_df_percent=percent))
    assert ("need" in vocabulary.local_copy["term"].to_pylist()) == is_kept


@pytest.mark.parametrize(("use_idf", "max_ngram"), [(False, 1), (True, 2)])
def test_non_broadcast_vocabulary_gives_same_vectors(analyzed, use_idf, max_ngram):
    settings = FeatureSettings(
        max_ngram, max_df_percent=50, max_terms=None, use_idf=use_idf
    )
    terms_df = select_terms(term_statistics(analyzed, max_ngram), len(ROWS), settings)
    broadcast_vocab = Vocabulary.of(terms_df)
    non_broadcast_vocab = Vocabulary.of(terms_df, broadcast_limit=2)
    terms = broadcast_vocab.local_copy["term"].to_pylist()
    assert terms == sorted(terms)
    assert "Broadcast" not in physical_plan(
        non_broadcast_vocab.vectorize(analyzed, "key", settings)
    )
    non_broadcast_vectors = collect_feature_vectors(
        non_broadcast_vocab, analyzed, settings
    )
    for key, vector in collect_feature_vectors(
        broadcast_vocab, analyzed, settings
    ).items():
        assert non_broadcast_vectors[key] == pytest.approx(vector)
    expected_weights = broadcast_vocab.term_weights(analyzed, "key", use_idf).toArrow()
    assert_same_table(
        non_broadcast_vocab.term_weights(analyzed, "key", use_idf), expected_weights
    )


def create_tokens_df(spark, token_lists):
    return spark.createDataFrame(zip(token_lists), "tokens array<string>")


def assert_fit_matches_exact_count(df, settings):
    stats_df = term_statistics(df, settings.max_ngram)
    expected = Vocabulary.of(select_terms(stats_df, df.count(), settings))
    assert (
        Vocabulary.fit(df, settings).local_copy.to_pylist()
        == expected.local_copy.to_pylist()
    )


def test_terms_with_rare_tokens_are_pruned_before_aggregation(spark, monkeypatch):
    stats_dfs = []

    def spy_term_statistics(*args):
        stats_dfs.append(term_statistics(*args))
        return stats_dfs[-1]

    monkeypatch.setattr("aidsift.models.features.term_statistics", spy_term_statistics)
    df = create_tokens_df(
        spark, [["need", "water", f"town{n}", "need"] for n in range(50)]
    )
    Vocabulary.fit(df, FeatureSettings(max_terms=2))
    expected = [("need", 100, 50), ("need water", 50, 50), ("water", 50, 50)]
    assert [sorted(stats_df.collect()) for stats_df in stats_dfs] == [expected]


@pytest.mark.parametrize(
    "lists",
    [
        [["a", "z"], ["a", "z"], ["b"], ["b"], ["c"], [], None],
        [["hand soap"], ["hand", "soap"]] * 2 + [["a"], ["b"]] * 3,
        [["a b", "c"], ["a", "b c"]] * 2 + [["x"], ["y"]] * 3,
        [["a", "a", "a"], []],
        [[], None],
        [],
    ],
    ids=[
        "ties",
        "lemma_like_a_pair",
        "equal_pairs",
        "few_tokens",
        "no_tokens",
        "no_rows",
    ],
)
def test_rare_token_pruning_preserves_vocabulary_for_edge_cases(spark, lists):
    assert_fit_matches_exact_count(
        create_tokens_df(spark, lists), FeatureSettings(max_terms=2)
    )


@pytest.mark.parametrize(("percent", "most_sent"), [(100, 1000), (100, 5), (10, 1000)])
def test_rare_token_pruning_preserves_vocabulary(
    spark, monkeypatch, percent, most_sent
):
    monkeypatch.setattr("aidsift.models.features.MAX_BROADCAST_TERMS", most_sent)
    rng = random.Random(4)
    token_lists = [
        [f"w{int(rng.paretovariate(0.5))}" for _ in range(n % 12)] for n in range(600)
    ]
    settings = FeatureSettings(max_terms=40, max_df_percent=percent)
    assert_fit_matches_exact_count(create_tokens_df(spark, token_lists), settings)


def test_text_and_verb_weights_are_configurable(spark, odd_dir):
    squared_norms = defaultdict(float)
    for row in features.weighted_features(
        spark, odd_dir, text_weight=3, verb_weight=4
    ).collect():
        squared_norms[row.msg_seq] += row.value**2
    assert {f"{total:.9g}" for total in squared_norms.values()} == {"0", "9", "25"}


def test_stages_round_trip_through_saved_mllib_pipeline(spark, tmp_path):
    df = spark.createDataFrame(
        [("The mice! Sending help",), ("The mice",)], "message string"
    )
    stages = [
        MessageCleaner(["the"]),
        LemmaTokenizer({"mice": "mouse"}),
        StartingVerbFlag(["send"]),
    ]
    Pipeline(stages=stages).fit(df.limit(0)).save(str(tmp_path / "model"))
    result_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert [(row.tokens, row.verb_flag) for row in result_df.collect()] == [
        (["mouse", "!", "send", "help"], 1.0),
        (["mouse"], 0.0),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_frequent_terms_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(
        build_statement("SELECT term, total_count FROM term_totals"), data_dir
    ).to_pydict()
    exact = dict(zip(exact["term"], exact["total_count"]))
    total = sum(exact.values())
    estimates = dict(text.approx_frequent_terms(spark, data_dir).collect())
    assert {term for term, count in exact.items() if count >= 0.0005 * total} <= set(
        estimates
    )
    for term, estimate in estimates.items():
        assert exact[term] >= 0.0004 * total
        assert abs(estimate - exact[term]) <= 0.0001 * total


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_vocabulary_sizes_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = build_statement("""
        WITH scoped AS (
            SELECT unnest(labels || ['*']) AS scope, text_no
            FROM store_rows JOIN text_of_row USING (msg_seq)
            UNION ALL SELECT unnest(names || ['*']), NULL FROM label_list)
        SELECT scope, 1 AS max_ngram, count(DISTINCT token) AS terms
        FROM scoped LEFT JOIN stored_tokens USING (text_no) GROUP BY scope
        UNION ALL
        SELECT scope, 2, count(DISTINCT term)
        FROM scoped LEFT JOIN stored_terms USING (text_no) GROUP BY scope""")
    exact = {
        (r["scope"], r["max_ngram"]): r["terms"]
        for r in run_sql(sql, data_dir).to_pylist()
    }
    estimates = {
        tuple(r[:2]): r[2]
        for r in text.approx_vocabulary_size(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, size in exact.items():
        assert estimates[key] == (pytest.approx(size, rel=0.05, abs=2) if size else 0)
