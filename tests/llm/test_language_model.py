"""Tests for the language model: exact counts, normalized probabilities and held-out scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aidsift.llm import language_model, queries
from aidsift.llm.language_model import LanguageModel
from aidsift.llm.maxent import MaxEntModel, MaxEntSettings, tokenize
from tests.llm.support import (
    create_documents_df,
    lower,
    generate_text,
    read_column,
    sorted_rows,
    split_words,
)

SMALL_MAXENT_SETTINGS = MaxEntSettings(table_bits=13, width=4, levels=2, rounds=2)


def reference_unigram_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in [*split_words(lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score
        )


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_text(
    spark, medium_dir
):
    texts = read_column(medium_dir, "documents", "doc_id", "text")
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = sorted(queries.language_model_scores(spark, medium_dir).collect())
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert actual == list(
        reference_unigram_scores(training_texts, sorted(texts.items()))
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_counts_edge_case_rows_and_words_outside_broadcast_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    monkeypatch.setattr(language_model, "_TOKENS_PER_TRAINER", 6000)
    train_rows = [
        (1, None),
        (2, ""),
        (None, "É é A a"),
        (3, generate_text(3, 30_000)),
        (4, "w" * 9999),
    ]
    train_rows += [(5, "one two three four five")] * 50
    model = LanguageModel.fit(
        create_documents_df(spark, train_rows), SMALL_MAXENT_SETTINGS, common_words=20
    )
    eval_rows = [*train_rows, (6, "five four three two one"), (7, "never seen")]
    actual = sorted_rows(model.score(create_documents_df(spark, eval_rows)).collect())
    assert [row[:4] for row in actual] == sorted_rows(
        reference_unigram_scores([text for _, text in train_rows], eval_rows)
    )
    score_by_id = {row[0]: row[4] for row in actual}
    assert 0 > score_by_id[5] > score_by_id[6] + 1


def test_empty_input_yields_no_rows_and_a_usable_model(spark):
    model = LanguageModel.fit(create_documents_df(spark, []), SMALL_MAXENT_SETTINGS)
    assert model.score(create_documents_df(spark, [])).collect() == []
    (row,) = model.score(create_documents_df(spark, [(1, "word")])).collect()
    assert row == (
        1,
        2,
        0,
        0.0,
        pytest.approx(2 * math.log10(1 / SMALL_MAXENT_SETTINGS.slots)),
    )


def test_slot_probabilities_sum_to_one_for_each_context():
    rng = np.random.default_rng(0)
    weights = rng.normal(
        size=(2**SMALL_MAXENT_SETTINGS.table_bits, SMALL_MAXENT_SETTINGS.width)
    ).astype(np.float32)
    model = MaxEntModel(
        SMALL_MAXENT_SETTINGS,
        rng.integers(1, 99, SMALL_MAXENT_SETTINGS.slots),
        weights,
        np.zeros(len(weights)),
    )
    tokens = tokenize(pa.array(["a b c d"]))
    probabilities = [
        10 ** model.log10_probabilities(tokens, np.full(5, slot))
        for slot in range(SMALL_MAXENT_SETTINGS.slots)
    ]
    assert sum(probabilities) == pytest.approx(np.ones(5), abs=1e-5)
