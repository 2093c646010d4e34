"""Detect and mask PII, using regexes for standard formats and a BiLSTM-CRF for the rest.

The tagger is trained on a bounded sample of labelled texts and shipped in the task closure. It
processes every character of every text in overlapping windows, which are decoded in batches.
Candidate spans from the windows are then reconciled across the whole text. No shuffle is needed.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, size, when
from pyspark.sql.pandas.types import from_arrow_type

from aidsift.llm.pii_examples import LabelledText, sample_labelled_texts
from aidsift.llm.pii_patterns import PII_KINDS, Span, is_plausible, find_pattern_spans
from aidsift.llm.tagger import OUTSIDE_TAG, NUM_SYMBOLS, Batch, Tagger
from aidsift.llm.text_bytes import lengths_to_offsets, is_run_start, iter_slices

# Each window is scored on its core; the margins overlap adjacent windows to provide context.
_CORE, _MARGIN = 272, 24
_WINDOW_BATCH_SIZE = 384
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 64
_GROUP_BYTES = 2**22
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_model": pa.bool_(),
        }
    )
)


class CandidateSpan(NamedTuple):
    """A span predicted by one or more windows, with its score."""

    span: Span
    evidence: float


def find_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``spans``: (``kind``, ``start``, ``end``, ``by_model``) structs sorted by kind and start.

    Offsets are in code points, and ends are exclusive. All regex matches are included, plus any
    model predictions that do not overlap them. If ``tagger`` is omitted, one is trained on the
    output of :func:`sample_labelled_texts` for ``docs``.

    Returns one row per input row. Spans depend only on the row's full text, so duplicate rows get
    identical spans. Null or empty text has no spans. Other columns pass through, but an existing
    ``spans`` column is overwritten.
    """
    tagger = tagger or train_tagger(sample_labelled_texts(docs))

    def detect_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, _GROUP_BYTES)
        return pa.array(
            [row for chunk in chunks for row in detect_spans(texts[chunk], tagger)],
            _SPANS_TYPE,
        )

    spans = arrow_udf(detect_batch, from_arrow_type(_SPANS_TYPE))(
        make_valid_utf8("text")
    )
    return docs.withColumn("spans", spans)


def mask_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Run :func:`find_pii` and replace each span in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null text becomes empty.
    """
    return find_pii(docs, tagger).withColumn(
        "text", _mask_column(coalesce("text", lit("")))
    )


def train_tagger(
    examples: Sequence[LabelledText],
    hidden_size: int = 8,
    steps: int = 350,
    seed: int = 0,
) -> Tagger:
    """Train a BIO tagger with begin and inside tags per PII kind. Training is deterministic."""
    rng = np.random.default_rng(seed)
    separator = "\n" * _MARGIN
    symbols = _encode_chars(
        separator.join(example.text for example in examples) + separator
    )
    offsets = lengths_to_offsets(
        [len(example.text) + len(separator) for example in examples]
    )
    tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
    span_midpoints = [0]
    for offset, example in zip(offsets, examples):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = 2 * PII_KINDS.index(kind) + 2
            tags[offset + start] -= 1
            span_midpoints.append(offset + (start + end) // 2)
    is_hard_negative = (tags == OUTSIDE_TAG) & (
        symbols - np.uint8(ord("0")) <= ord("@") - ord("0")
    )
    hard_negatives = np.append(np.flatnonzero(is_hard_negative), 0)
    sampling_pools = (
        [np.array(span_midpoints)] * 5 + [hard_negatives] + [len(symbols)] * 2
    )

    def sample_batch() -> Batch:
        centres = [
            rng.choice(pool, _TRAINING_BATCH // len(sampling_pools))
            for pool in sampling_pools
        ]
        shifts = rng.integers(
            _TRAINING_WINDOW // 4, 3 * _TRAINING_WINDOW // 4, _TRAINING_BATCH
        )
        indices = (
            np.concatenate(centres) - shifts + np.arange(_TRAINING_WINDOW)[:, None]
        )
        return symbols.take(indices, mode="wrap"), tags.take(indices, mode="wrap")

    tagger = Tagger.untrained(2 * len(PII_KINDS) + 1, hidden_size, rng)
    _init_bio_transitions(tagger.transitions)
    tagger.train(sample_batch, steps)
    return tagger


def detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    """Return ``(kind, start, end, by_model)`` tuples for each text in a small batch."""
    texts = texts.fill_null("")
    strings = texts.to_pylist()
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    candidates_by_row, results = defaultdict(list), []
    for row, candidate in _predict_candidate_spans(strings, tagger):
        candidates_by_row[row].append(candidate)
    for row, text in enumerate(strings):
        pattern_spans = find_pattern_spans(text) if may_match[row] else []
        model_spans = (
            resolve_overlaps(text, candidates_by_row[row], pattern_spans)
            if row in candidates_by_row
            else []
        )
        spans = [(*span, False) for span in pattern_spans] + [
            (*span, True) for span in model_spans
        ]
        results.append(
            sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        )
    return results


def resolve_overlaps(
    text: str, candidates: list[CandidateSpan], existing_spans: list[Span]
) -> list[Span]:
    """Select the top-scoring set of candidates that overlap neither each other nor ``existing_spans``.

    Adjacent or overlapping candidates of the same kind are merged first, which restores spans that
    cross a window boundary or are longer than a window. Implausible candidates are filtered out,
    and the rest are selected by weighted interval scheduling.
    """
    is_covered, merged = np.zeros(len(text), bool), []
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    for span, score in sorted(candidates):
        if (
            merged
            and merged[-1].span.kind == span.kind
            and span.start <= merged[-1].span.end
        ):
            previous = merged.pop()
            span = previous.span._replace(end=max(previous.span.end, span.end))
            score += previous.evidence
        merged.append(CandidateSpan(_snap_to_word_boundaries(text, span), score))
    intervals = sorted(
        (span.end, span, score)
        for span, score in merged
        if not is_covered[span.start : span.end].any()
        and is_plausible(span.kind, text[span.start : span.end])
    )
    ends = [end for end, _, _ in intervals]
    best_scores = [0.0]
    for _, span, score in intervals:
        best_scores.append(
            max(
                best_scores[-1],
                score + best_scores[bisect.bisect_right(ends, span.start)],
            )
        )
    selected, idx = [], len(intervals)
    while idx:
        if best_scores[idx] == best_scores[idx - 1]:
            idx -= 1
        else:
            selected.append(intervals[idx - 1][1])
            idx = bisect.bisect_right(ends, selected[-1].start)
    return selected


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), NUM_SYMBOLS - 1
    ).astype(np.uint8)


def _init_bio_transitions(transitions: np.ndarray) -> None:
    """Initialize the transition scores in place to favour BIO sequences: O, B, I, ..., I, O."""
    begin_tags = np.arange(1, len(transitions), 2)
    transitions[:] = -6
    transitions[OUTSIDE_TAG, OUTSIDE_TAG] = transitions[begin_tags, begin_tags + 1] = 0
    transitions[begin_tags + 1, begin_tags + 1] = 0
    transitions[OUTSIDE_TAG, begin_tags] = transitions[begin_tags + 1, OUTSIDE_TAG] = -2


def _predict_candidate_spans(
    texts: list[str], tagger: Tagger
) -> Iterator[tuple[int, CandidateSpan]]:
    """Decode all windows and yield ``(row index, candidate)`` pairs.

    Each text starts a new window and is padded, so predictions do not depend on adjacent texts.
    """
    window_counts = [(len(text) + _MARGIN) // _CORE + 1 for text in texts]
    padded = "".join(
        text.ljust(count * _CORE, "\n") for text, count in zip(texts, window_counts)
    )
    symbols = _encode_chars("\n" * _MARGIN + padded + "\n" * _MARGIN)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, _CORE + 2 * _MARGIN)[
        ::_CORE
    ]
    window_offsets = lengths_to_offsets(window_counts)
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        emissions = tagger.emissions(
            windows[batch_start : batch_start + _WINDOW_BATCH_SIZE].T
        )
        tags = tagger.best_tags(emissions)
        for window in np.flatnonzero(tags.any(axis=0)):
            row = int(row_indices[batch_start + window])
            char_offset = (
                int(batch_start + window - window_offsets[row]) * _CORE - _MARGIN
            )
            for (kind, start, end), score in _tags_to_candidate_spans(
                tags[:, window], emissions[:, :, window]
            ):
                start = max(char_offset + start, 0)
                end = min(char_offset + end, len(texts[row]))
                if start < end:
                    yield row, CandidateSpan(Span(kind, start, end), score)


def _tags_to_candidate_spans(
    tags: np.ndarray, emissions: np.ndarray
) -> Iterator[CandidateSpan]:
    """Yield spans that overlap the window's core, scored by their log-odds against O in the core."""
    kind_ids = (tags + 1) // 2
    log_odds = emissions[np.arange(len(tags)), tags] - emissions[:, OUTSIDE_TAG]
    boundaries = [*np.flatnonzero(is_run_start(kind_ids)).tolist(), len(tags)]
    for start, end in zip(boundaries, boundaries[1:]):
        core_scores = log_odds[max(start, _MARGIN) : min(end, _MARGIN + _CORE)]
        if kind_ids[start] and len(core_scores):
            yield CandidateSpan(
                Span(PII_KINDS[kind_ids[start] - 1], start, end),
                float(core_scores.sum()),
            )


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Expand a span to alphanumeric boundaries, then trim whitespace and trailing periods or commas."""
    kind, start, end = span
    while start > 0 and text[start - 1 : start + 1].isalnum():
        start -= 1
    while end < len(text) and text[end - 1 : end + 1].isalnum():
        end += 1
    while start < end - 1 and text[start].isspace():
        start += 1
    while start < end - 1 and (text[end - 1].isspace() or text[end - 1] in ".,"):
        end -= 1
    return Span(kind, start, end)


def _mask_column(text: Column) -> Column:
    """Mask only the texts that have spans, to avoid serializing the others to Python again."""

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    text_to_mask = when(size("spans") > 0, make_valid_utf8(text))
    return coalesce(arrow_udf(mask_batch, "string")(text_to_mask, "spans"), text)


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*segments, text[cursor:]])
