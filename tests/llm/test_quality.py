"""Test quality counts against a Python reference, and predictions against held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from aidsift.llm import queries
from aidsift.llm.label_model import LabelModel
from aidsift.llm.quality import QUALITY_RULES, score_quality
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_column,
    sorted_rows,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    sizes = len(words), len("".join(words))
    return (
        *sizes,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n\t\n",
        "a\u00a0b\x1fc",
        "x\n\nx\n x\nx\r",
        "<é😀>|#",
        "a " * 5,
        "a " * 6,
    ]
    texts += [" ".join(rng.choices("abA", k=rng.randrange(60))) for _ in range(40)]
    texts += [
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}",
        generate_text(3, 30_000) * 2,
        "w" * 200_000,
    ]
    rows = [*enumerate(texts), (None, generate_text(4, 50)), (7, texts[7])]
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    scored_df = score_quality(create_documents_df(spark, rows))
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert sorted_rows(scored_df.select("doc_id", *columns).collect()) == sorted_rows(
        expected
    )
    assert scored_df.filter("base_failed AND kept").count() == 0


def test_empty_input_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).collect() == []


def test_single_negative_vote_does_not_drop_document_from_clean_corpus(spark):
    rows = [(n, generate_text(n, 20 + n)) for n in range(200)] + [
        (-1, generate_text(-1, 80).rstrip("."))
    ]
    scored_df = score_quality(create_documents_df(spark, rows))
    votes = (
        scored_df.filter("doc_id = -1")
        .select(*(rule.vote() for rule in QUALITY_RULES))
        .first()
    )
    assert votes.count(-1) == 1
    assert scored_df.filter("NOT kept").count() == 0


def test_predictions_match_manual_labels(spark, medium_dir):
    labels = read_column(medium_dir, "labels", "doc_id", "quality")
    rows = queries.quality_rules(spark, medium_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(3)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return [vote if rng.random() < 0.8 else 0 for vote in votes]

    votes_df = spark.createDataFrame(
        [simulate_votes(1 if n % 10 < 7 else -1) for n in range(20_000)]
    )
    model = LabelModel.fit(votes_df, [col(name) for name in votes_df.columns])
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
