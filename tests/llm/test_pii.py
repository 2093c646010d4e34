"""Tests for PII detection and masking. All addresses, numbers and keys here are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidsift.llm import queries
from aidsift.llm.pii import (
    CandidateSpan,
    find_pii,
    mask_pii,
    resolve_overlaps,
    detect_spans,
    train_tagger,
)
from aidsift.llm.pii_examples import augment_with_synthetic_pii
from aidsift.llm.pii_patterns import Span, find_pattern_spans
from aidsift.llm.tagger import Tagger, viterbi
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_column,
    sorted_rows,
)

TEXT_FRAGMENTS = (
    "a @ . - _ + ( ) é 0 1 25 256 4111 1111 4111111111111111 1.2.3 b.c".split() + [" "]
)


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card(value):
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    excerpts = [generate_text(seed, 50) for seed in range(200)]
    return train_tagger(augment_with_synthetic_pii(excerpts, 4000, random.Random(0)))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_query_returns_all_pattern_matches_and_no_spans_for_plain_text(
    spark, small_dir
):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    rows = queries.pii_spans(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans


def test_tagger_detects_held_out_pii_missed_by_patterns(tagger):
    held_out = augment_with_synthetic_pii(
        [generate_text(-n, 90) for n in range(900, 950)], 600, random.Random(9)
    )
    detected = detect_spans(pa.array([example.text for example in held_out]), tagger)
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(detected) for span in spans if span[3]
    }
    unmatched_indices = (
        i for i, example in enumerate(held_out) if not find_pattern_spans(example.text)
    )
    expected = {(i, *span) for i in unmatched_indices for span in held_out[i].spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected), 200)


def test_detects_spans_across_window_boundaries(tagger):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08"
    prefixes = [f'{generate_text(1, 60)[:size]} token = "' for size in range(180, 300)]
    actual = detect_spans(
        pa.array([f'{prefix}{secret}" {generate_text(2, 20)}' for prefix in prefixes]),
        tagger,
    )
    assert actual == [
        [("secret", len(prefix), len(prefix) + len(secret), True)]
        for prefix in prefixes
    ]


def test_masks_pii_in_edge_case_rows(spark, tagger):
    filler = "a" * 100_000 + " " + "7" * 5000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "😀 ann@example.org é", "😀 [EMAIL] é"),
        *[(3, "Call (202) 555-0143 or +1 202 555 0199.", "Call [PHONE] or [PHONE].")]
        * 2,
        (4, "to root@10.0.0.1 now", "to [EMAIL] now"),
        (5, f"{filler} and 4111 1111 1111 1111 @", f"{filler} and [CARD] @"),
        (6, *["In 2019 order 4111111111111112 cost 3.50 with v1.2.3"] * 2),
    ]
    masked_df = mask_pii(
        create_documents_df(spark, [case[:2] for case in cases]), tagger
    )
    expected = [(doc_id, text) for doc_id, _, text in cases]
    assert sorted_rows(masked_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert find_pii(create_documents_df(spark, []), tagger).collect() == []


def test_resolve_overlaps_selects_highest_scoring_disjoint_spans():
    text = "202-555-0143-4111-1111-1111-1111-abcdefgh"
    candidates = [
        CandidateSpan(Span("phone", 0, 12), 3.0),
        CandidateSpan(Span("card", 13, 32), 3.0),
    ]
    full_span = Span("secret", 0, len(text))
    assert set(
        resolve_overlaps(text, [*candidates, CandidateSpan(full_span, 5.0)], [])
    ) == {c.span for c in candidates}
    assert resolve_overlaps(text, [*candidates, CandidateSpan(full_span, 7.0)], []) == [
        full_span
    ]
    assert resolve_overlaps(text, candidates, [Span("ip", 11, 14)]) == []


def brute_force_path_scores(emissions, transitions):
    paths = list(product(range(len(transitions)), repeat=len(emissions)))
    steps = range(len(emissions))
    return {
        p: emissions[steps, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
    }


def test_viterbi_decoding_finds_highest_scoring_path(tagger):
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for window, tags in enumerate(viterbi(emissions, transitions).T):
        scores = brute_force_path_scores(emissions[:, :, window], transitions)
        assert tuple(tags) == max(scores, key=scores.get)
    text = (generate_text(3, 300) + " bob@example.org ").encode("ascii", "replace") * 4
    emissions = tagger.emissions(
        np.frombuffer(text[:6000], np.uint8).reshape(-1, 100).T
    )
    assert (tagger.best_tags(emissions) == viterbi(emissions, tagger.transitions)).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = Tagger(
        *(w.astype(float) for w in vars(Tagger.untrained(3, 4, rng)).values())
    )
    symbols = np.array([[65], [48], [64], [97]])
    tags = np.array([[0], [1], [2], [0]])

    def compute_loss():
        emissions = model.emissions(symbols)[:, :, 0]
        scores = [
            brute_force_path_scores(emissions, scale * model.transitions)
            for scale in (1, 0)
        ]
        return (
            sum(np.logaddexp.reduce([*s.values()]) - s[0, 1, 2, 0] for s in scores)
            / tags.size
        )

    for weights, gradient in zip(
        vars(model).values(), model.gradients(symbols, tags)[0]
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
