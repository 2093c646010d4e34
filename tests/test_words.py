"""Tests for word counts per label. All texts and label strings are synthetic."""

import re

import pytest

from aidsift.operators.consolidation import attach_labels
from aidsift.operators.labels import MAX_LABELS, current_labels, dense_label_names
from aidsift.operators.words import count_words_by_label
from aidsift.queries import text
from aidsift.sources import schemas
from tests.support import physical_plan, shuffled_types, write_tables


def test_top_terms_partitions_by_word_without_broadcast(spark, small_dir):
    plan = physical_plan(text.top_terms_by_label(spark, small_dir))
    assert re.search(r"hashpartitioning\(word#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(label#\d+, word", plan)
    assert "Broadcast" not in plan


def test_attach_labels_joins_without_shuffling_arrays(spark):
    rows = [
        (1, 7, "water-1"),
        (2, 7, "water-1;meals-1;meals-1"),
        (3, 7, None),
        (4, 8, "water-1"),
    ]
    rows += [
        (5, 8, "water-0"),
        (6, None, "water-1"),
        (7, 9, ""),
        (8, 10, ";-1;_-1;a b-1"),
    ]
    ids = [7, 7, 8, None, 9, 10, 11]
    messages_df = spark.createDataFrame(enumerate(ids), "msg_seq bigint, id bigint")
    labels_df = current_labels(spark.createDataFrame(rows, schemas.CATEGORIES))
    labelled_df = attach_labels(messages_df, labels_df, hot={7: 0.3})
    assert shuffled_types(labelled_df) == {"bigint", "int", "string"}
    hot_key_labels = ["meals", "water"]
    actual = [row.labels for row in labelled_df.orderBy("msg_seq").collect()]
    assert actual == [hot_key_labels, hot_key_labels, [], [], [], ["_"], []]


@pytest.mark.parametrize(
    "labels", [None, ["7", "silent", "word"]], ids=["rows", "columns"]
)
def test_word_counts_handle_edge_cases_in_row_and_column_layouts(spark, labels):
    rows = [
        ("help help tent", ["7", "word"]),
        ("help", ["word"]),
        ("help", ["word"]),
        ("help unheard", []),
        ("help unheard", None),
        ("", ["silent"]),
        (None, ["silent"]),
    ]
    messages_df = spark.createDataFrame(rows, "text string, labels array<string>")
    counts_df = count_words_by_label(messages_df, "text", labels)
    assert counts_df.dtypes == [
        ("label", "string"),
        ("word", "string"),
        ("occurrences", "bigint"),
    ]
    expected = [
        ("7", "help", 2),
        ("7", "tent", 1),
        ("word", "help", 4),
        ("word", "tent", 1),
    ]
    assert sorted(counts_df.collect()) == expected


@pytest.mark.parametrize(
    ("strings", "expected"),
    [
        (
            ["water-1;meals-1;never-0", "water-1", "water-0", "", None],
            ["meals", "water"],
        ),
        ([f"topic_{n}-1" for n in range(30)], None),
        ([None], []),
    ],
    ids=["dense", "sparse", "none"],
)
def test_only_dense_labels_become_columns(spark, strings, expected):
    rows = [(n, n, label_string) for n, label_string in enumerate(strings)]
    assert (
        dense_label_names(spark.createDataFrame(rows, schemas.CATEGORIES)) == expected
    )


def test_top_terms_supports_more_than_max_labels(spark, tmp_path):
    label_names = sorted(f"topic_{i}" for i in range(MAX_LABELS + 1))
    data_dir = write_tables(
        tmp_path,
        messages=[(seq, 1, "water", None, "news") for seq in (1, 2)],
        message_categories=[(1, 1, ";".join(f"{name}-1" for name in label_names))],
    )
    actual = text.top_terms_by_label(spark, data_dir).collect()
    assert sorted(actual) == [(name, "water", 2, 1) for name in label_names]
