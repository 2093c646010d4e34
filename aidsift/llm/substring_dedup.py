"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk ends after every word whose
hash is the minimum of some sliding window of words. Boundaries depend only on local content, so a
passage is chunked the same way wherever it appears, and an insertion affects only nearby chunks.
Chunks are deduplicated by digest, and a long enough run of duplicate chunks is a repeated passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from aidsift.functions.arrow_lists import get_parent_indices
from aidsift.llm.corpus import join_as_struct, select_id_and_text, expand_struct
from aidsift.llm.shared_keys import Entries, find_shared_keys
from aidsift.llm.text_bytes import (
    Words,
    extend_hash,
    lag_within_runs,
    mix64,
    positions_in_runs,
    is_run_start,
    sum_runs,
    iter_slices,
    split_words,
)

WINDOW_WORDS = 9
_GEAR_BYTES = 16
_CONTEXT_WORDS = 3
_BYTES_PER_CHUNK = 25
_MAX_DOC_ID = 2**63 - 1
# One pseudorandom value per byte; whitespace and control characters map to zero.
_GEAR_TABLE = (
    mix64(np.arange(256, dtype=np.uint64)) * (np.arange(256) > ord(" "))
).astype(np.uint16)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "n_repeated_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)


class Chunks(NamedTuple):
    """Chunks in text order, as parallel arrays of row index, byte range, word count and digest."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def remove_repeated_passages(docs_df: DataFrame, min_words: int = 27) -> DataFrame:
    """Remove from ``text`` each run of previously seen chunks with at least ``min_words`` words.

    A chunk is previously seen if it occurs in a document with a lower ``doc_id`` or earlier in the
    same text. The boundary chunks of a passage contain at most 24 of its words in total, so by
    default every repeat longer than 50 words is detected. Adds ``removed`` (end-exclusive code
    point ranges in the original text), ``n_removed_words``, and ``n_repeated_words``, which also
    counts first occurrences.

    Returns one row per input row. Null text becomes an empty string, and long texts are never
    truncated. Rows with the same ``doc_id`` are not deduplicated against each other, nor are rows
    with a null ``doc_id``, which are ordered last. Other columns are preserved unless their names
    collide with an output column.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    texts_df = select_id_and_text(docs_df).withColumn("doc_id", doc_id)

    def iter_chunk_digests(batch: pa.RecordBatch) -> Iterator[Entries]:
        for row_slice in iter_slices(batch["text"]):
            chunks = split_into_chunks(batch["text"][row_slice])
            yield chunks.digest, batch["doc_id"][row_slice].to_numpy()[chunks.row]

    def rewrite_batch(
        texts: pa.Array, first_digests: pa.Array, seen_digests: pa.Array
    ) -> pa.Array:
        results = [
            _rewrite(texts[s], first_digests[s], seen_digests[s], min_words)
            for s in iter_slices(texts)
        ]
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shared_digests_df = (
        find_shared_keys(texts_df, iter_chunk_digests, total_bytes // _BYTES_PER_CHUNK)
        .groupBy("owner")
        .agg(
            expr("collect_set(key) FILTER (WHERE is_lowest) AS firsts"),
            expr("collect_set(key) FILTER (WHERE NOT is_lowest) AS laters"),
        )
    )
    joined_df = join_as_struct(docs_df, shared_digests_df, "removed", owner=doc_id)
    rewrite_udf = arrow_udf(rewrite_batch, from_arrow_type(_RESULT_TYPE))
    return expand_struct(
        joined_df,
        rewrite_udf(make_valid_utf8("text"), "removed.firsts", "removed.laters"),
    )


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts into chunks of about five words, treating all whitespace characters the same.

    Each digest also covers the three words before its chunk, which makes coincidental matches
    between short chunks unlikely.
    """
    words = _split_ideographs(split_words(texts))
    word_counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(texts)), word_counts)
    positions = positions_in_runs(word_counts)

    window_min = _gear_hashes(words.data)[words.ends - 1].astype(
        np.int64
    ) << 40 | np.arange(len(row))
    for _ in range(WINDOW_WORDS - 1):
        window_min = np.minimum(window_min[:-1], window_min[1:])
    is_boundary = np.zeros(len(row) + 1, bool)
    is_boundary[
        (window_min[positions[WINDOW_WORDS - 1 :] >= WINDOW_WORDS - 1] & (2**40 - 1))
        + 1
    ] = True
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)

    word_hashes = ngram_hashes = words.hashes()
    for lag in range(1, _CONTEXT_WORDS + 1):
        ngram_hashes = extend_hash(
            ngram_hashes, lag_within_runs(word_hashes, positions, lag)
        )
    row = row[bounds[:-1]]
    start = words.starts[bounds[:-1]]
    end = words.ends[bounds[1:] - 1]
    offset = words.offsets[row]
    return Chunks(
        row,
        start - offset,
        end - offset,
        np.diff(bounds),
        sum_runs(mix64(ngram_hashes), bounds),
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, using recursive doubling."""
    hashes = _GEAR_TABLE.take(data)
    for power in range(_GEAR_BYTES.bit_length() - 1):
        hashes[2**power :] += hashes[: -(2**power)] << np.uint16(2**power)
    return hashes


def _split_ideographs(words: Words) -> Words:
    """Start a new word at each character from U+3000 to U+9FFF, as these scripts use no spaces."""
    ideograph_starts = np.flatnonzero(words.data - np.uint8(0xE3) < 7)
    if not len(ideograph_starts):
        return words
    split_points = np.setdiff1d(ideograph_starts, words.starts, assume_unique=True)
    starts, ends = (
        np.sort(np.append(edges, split_points)) for edges in (words.starts, words.ends)
    )
    return words._replace(
        starts=starts, ends=ends, bounds=np.searchsorted(starts, words.offsets)
    )


def _rewrite(
    texts: pa.Array, first_digests: pa.Array, seen_digests: pa.Array, min_words: int
) -> pa.Array:
    """Remove previously seen passages from ``texts`` and return one result struct per row.

    For each row, ``first_digests`` lists the shared digests that first occur in that document, and
    ``seen_digests`` lists those that already occur in an earlier document.
    """
    chunks = split_into_chunks(texts)
    chunk_keys = extend_hash(chunks.row.view(np.uint64), chunks.digest)
    unique_keys, first_index, inverse, key_counts = np.unique(
        chunk_keys, True, True, True
    )

    def is_listed(digest_lists: pa.ListArray) -> np.ndarray:
        digests = digest_lists.flatten().to_numpy().view(np.uint64)
        listed_keys = extend_hash(
            get_parent_indices(digest_lists).view(np.uint64), digests
        )
        return np.isin(unique_keys, listed_keys, assume_unique=True)[inverse]

    is_seen = is_listed(seen_digests) | (
        first_index[inverse] < np.arange(len(chunk_keys))
    )
    is_repeated = is_seen | is_listed(first_digests) | (key_counts[inverse] > 1)
    repeated, removed = (
        _merge_flagged_chunks(chunks, mask, min_words)
        for mask in (is_repeated, is_seen)
    )

    deduped = texts.fill_null("").cast("binary").to_pylist()
    spans = [[]] * len(texts)
    bounds = np.searchsorted(removed.row, np.arange(len(texts) + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        ranges = slice(bounds[row], bounds[row + 1])
        deduped[row], spans[row] = _remove_byte_ranges(
            deduped[row], removed.start[ranges], removed.end[ranges]
        )
    word_counts = [
        np.bincount(p.row, p.words, len(texts)).astype(np.int64)
        for p in (repeated, removed)
    ]
    columns = [
        pa.array(v, field.type)
        for v, field in zip([*word_counts, spans, deduped], _RESULT_TYPE)
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))


def _merge_flagged_chunks(chunks: Chunks, mask: np.ndarray, min_words: int) -> Chunks:
    """Merge each run of flagged chunks into one chunk, dropping runs under ``min_words`` words."""
    bounds = np.append(
        np.flatnonzero(is_run_start(mask) | is_run_start(chunks.row)), len(mask)
    )
    word_counts = sum_runs(chunks.words, bounds)
    is_selected = mask[bounds[:-1]] & (word_counts >= min_words)
    first = bounds[:-1][is_selected]
    last = bounds[1:][is_selected] - 1
    first_chunks = Chunks(*(field[first] for field in chunks))
    return first_chunks._replace(end=chunks.end[last], words=word_counts[is_selected])


def _remove_byte_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list[tuple]]:
    """Return the text with the byte ranges removed, and those ranges as code point offsets."""
    segments, spans, byte_pos, char_pos = [], [], 0, 0
    for start, end in zip(starts, ends):
        segments.append(text[byte_pos:start])
        span_start = char_pos + len(segments[-1].decode())
        byte_pos = end
        char_pos = span_start + len(text[start:end].decode())
        spans.append((span_start, char_pos))
    return b"".join([*segments, text[byte_pos:]]), spans
