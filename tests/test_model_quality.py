"""Tests for held-out model accuracy and model behaviour when there is no usable training data."""

import json
import logging
from collections import Counter

import pandas as pd
import pytest
from aidsift.plans import translate
from aidsift.queries import scoring, streams
from aidsift.queries.shared_sql import build_statement
from aidsift.sources.folders import read_manifest
from tests.support import exhaustive, labelled_rows, micro_f1, run_sql

# Jobs that fit each label several times use a label subset; exhaustive runs cover all labels.
MULTI_FIT_DATASETS = pytest.mark.parametrize(
    "tables", ["few_labels_dir", exhaustive("medium_dir")]
)


@pytest.fixture(scope="module")
def labelled(medium_dir):
    sql = build_statement(
        "SELECT message, labels FROM store_rows WHERE label_sum > 0 ORDER BY msg_seq"
    )
    return run_sql(sql, medium_dir).to_pylist()


@pytest.fixture(scope="module")
def majority(labelled):
    label_counts = Counter(label for row in labelled for label in row["labels"])
    return [label for label, count in label_counts.items() if 2 * count > len(labelled)]


@pytest.fixture(scope="module")
def good_f1(labelled, majority):
    """Return a micro-F1 threshold well above the majority-label baseline."""
    return micro_f1([(row["labels"], majority) for row in labelled]) + 0.35


def assert_model_quality(rows, f1_threshold):
    assert micro_f1([(row.actual, row.predicted) for row in rows]) > f1_threshold
    assert all(row.predicted == sorted(row.predicted) for row in rows)
    assert not any("lone_minor" in row.predicted for row in rows)


def balanced_accuracy(rows) -> float:
    accuracies = []
    for label in {label for row in rows for label in row.actual}:
        pos_correct = [label in row.predicted for row in rows if label in row.actual]
        neg_correct = [
            label not in row.predicted for row in rows if label not in row.actual
        ]
        if min(len(pos_correct), len(neg_correct)) >= 20:
            accuracies.append(
                (
                    sum(pos_correct) / len(pos_correct)
                    + sum(neg_correct) / len(neg_correct)
                )
                / 2
            )
    return sum(accuracies) / len(accuracies)


def f1_from_counts(rows) -> float:
    true_positives = sum(row.tp for row in rows)
    errors = sum(row.fp + row.fn for row in rows)
    return 2 * true_positives / (2 * true_positives + errors)


def majority_label_set_ratio(input_dir) -> float:
    label_set_counts = Counter(map(tuple, labelled_rows(input_dir).values()))
    return max(label_set_counts.values()) / label_set_counts.total()


@pytest.mark.parametrize(
    ("query", "tables", "rows"),
    [
        (streams.classify_stream, "odd_dir", 21),
        (scoring.route_inbox_end_to_end, "empty_dir", 0),
        (scoring.classify_stored_samples, "empty_dir", 0),
        (streams.classify_stream, "empty_dir", 0),
        (scoring.classify_translated_messages, "empty_dir", 0),
    ],
)
def test_queries_handle_edge_case_and_empty_tables(spark, request, query, tables, rows):
    assert len(query(spark, request.getfixturevalue(tables)).collect()) == rows
