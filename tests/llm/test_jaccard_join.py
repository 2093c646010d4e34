"""Tests for the Jaccard similarity join and its helpers against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from aidsift.llm import queries, queries_sql
from aidsift.llm.components import connected_components, local_components
from aidsift.llm.count_tree import CountTree
from aidsift.llm.jaccard_join import cluster_similar_documents
from aidsift.llm.shingles import SimilaritySettings
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    lower,
    generate_text,
    run_sql,
    sorted_rows,
    split_words,
)
from tests.support import assert_same_table


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force_dedup(rows, shingle_size, threshold_percent):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingled_docs = [
        (doc_id, build_shingles(split_words(lower(text)))) for doc_id, text in rows
    ]
    docs_with_id = [doc for doc in shingled_docs if doc[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if meets_jaccard_threshold(x, y, threshold_percent)
    ]
    roots = find_connected_components((doc_id for doc_id, _ in docs_with_id), edges)
    return [
        (doc_id, len(shingles), roots.get(doc_id)) for doc_id, shingles in shingled_docs
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"x{rng.random()}"])
    return " ".join(words)


def build_edge_case_corpus() -> list[tuple]:
    """Build near-threshold clusters, a transitive chain, a shared passage and edge-case rows."""
    rng = random.Random(5)
    chain_words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(2, 120), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(3 + n % 12, 20 + 70 * (n % 12)), n % 17, rng)
        for n in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(20, 150)} {generate_text(100 + n, 4 * n)}" for n in range(40)
    ]
    texts += [" ".join(chain_words[:count]) for count in (8, 9, 10)]
    texts += [None, "", " \n", "Two words", "two\tWORDS ", "É one", "é one"]
    texts += [
        "z" * 99,
        "z" * 98 + "y",
        generate_text(30, 20_000),
        apply_random_edits(generate_text(30, 20_000), 300, rng),
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, generate_text(2, 120)),
        (900, generate_text(40, 9)),
        (900, generate_text(40, 9)),
        (900, generate_text(41, 9)),
    ]
    return [*enumerate(texts, -5), *id_edge_cases, (899, generate_text(41, 9))]


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.SHINGLE_COMPONENTS_SQL, small_dir)
    assert_same_table(queries.jaccard_join(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("size", "percent", "tile_shingles"), [(5, 80, 4000), (2, 60, 400_000)]
)
def test_clusters_match_brute_force_across_tile_sizes(
    spark, size, percent, tile_shingles
):
    rows = build_edge_case_corpus()
    actual = cluster_similar_documents(
        create_documents_df(spark, rows),
        SimilaritySettings(size, percent),
        tile_shingles,
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        brute_force_dedup(rows, size, percent)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).collect() == []


def test_count_tree_matches_brute_force_and_prunes_candidate_pairs():
    rng = np.random.default_rng(1)
    base_tokens = rng.integers(-(2**63), 2**63, (20, 100))
    token_arrays = [
        np.sort(base_tokens[n % 20][rng.random(100) < 0.88]) for n in range(300)
    ]
    tree = CountTree(token_arrays, len(token_arrays), 80)
    token_sets = [set(tokens.tolist()) for tokens in token_arrays]
    labels = tree.link_all().tolist()
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if meets_jaccard_threshold(token_sets[a], token_sets[b], 80)
    ]
    assert dict(enumerate(map(labels.index, labels))) == find_connected_components(
        range(300), edges
    )
    assert tree.verified < 3 * len(token_arrays)


def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled_nodes = random.Random(6).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (50, 50),
    ]
    edges += [(node, 2999) for node in range(200, 2999)]
    expected = find_connected_components(range(3000), edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert dict(enumerate(local_components(3000, *np.array(edges).T))) == expected
