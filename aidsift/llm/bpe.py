"""Byte-level BPE encoding and decoding from a pretrained table of merge ranks.

Each task deduplicates the pre-tokens in a few megabytes of text and encodes each one once. Their
bytes share a single linked list and priority queue, so all occurrences of a merge rank are
processed in one batch. The cost is near linear even if a single pre-token spans the whole text.
No shuffle is needed, and only the vocabulary is broadcast.
"""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from aidsift.functions.arrow_lists import lookup_indices
from aidsift.llm.pretokens import build_char_class_table, split_pretokens
from aidsift.llm.rank_queue import RankQueue
from aidsift.llm.text_bytes import (
    to_binary_array,
    lengths_to_offsets,
    sum_runs,
    iter_slices,
    to_utf8_buffer,
)

_GROUP_BYTES = 8 * 2**20
_PUSH_BATCH_SIZE = 2**18
_TOMBSTONE = -1


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file (one base64 token and its rank per line) and return tokens in rank order."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


class BytePairTokenizer:
    """BPE column functions for a vocabulary given as a list of tokens in rank order.

    Special tokens are treated as ordinary text. A null text or id list is treated as empty, texts
    are never truncated, and invalid UTF-8 is replaced with U+FFFD. Merges of equal rank are applied
    left to right. Rows are processed independently, and other columns are left unchanged.
    """

    def __init__(self, spark: SparkSession, tokens: list[bytes]):
        self._shared = spark.sparkContext.broadcast(vars(Vocabulary.of(tokens)))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        return self._apply(Vocabulary.encode, "array<int>", make_valid_utf8(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""
        return self._apply(Vocabulary.count, "bigint", make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        return self._apply(Vocabulary.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        schema = "struct<ids: array<int>, decoded: binary>"
        return self._apply(Vocabulary.round_trip, schema, make_valid_utf8(text))

    def _apply(self, method, return_type: str, input_col: Column | str) -> Column:
        broadcast_vocab = self._shared

        def apply(column: pa.Array) -> pa.Array:
            return method(Vocabulary(**broadcast_vocab.value), column)

        return arrow_udf(apply, return_type)(input_col)


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed vocabulary. ``len(tokens)`` is the sentinel for "no token" and "no merge"."""

    tokens: pa.Array
    kinds: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        """Build a vocabulary whose merge table holds every split of a token into two tokens."""
        token_to_id = {token: rank for rank, token in enumerate(tokens)}
        sentinel = len(tokens)
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        merges = sorted(
            (
                token_to_id[token[:split]] * (sentinel + 1)
                + token_to_id[token[split:]],
                rank,
            )
            for token, rank in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        )
        keys, ranks = np.array([*merges, ((sentinel + 1) ** 2, sentinel)]).T
        return cls(
            pa.array(tokens, pa.large_binary()),
            build_char_class_table(),
            np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32),
            keys.copy(),
            ranks.astype(np.min_scalar_type(sentinel)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for group in iter_slices(texts, _GROUP_BYTES):
            encoded, indices, text_offsets = self._encode_distinct(texts[group])
            ids = encoded.take(indices)
            chunks.append(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            )
        return pa.concat_arrays(chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        chunks = [np.zeros(0, np.int64)]
        for group in iter_slices(texts, _GROUP_BYTES):
            encoded, indices, text_offsets = self._encode_distinct(texts[group])
            chunks.append(
                sum_runs(encoded.value_lengths().take(indices).to_numpy(), text_offsets)
            )
        return pa.array(np.concatenate(chunks))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = to_utf8_buffer(self.tokens.take(ids.flatten()))
        return to_binary_array(data, byte_offsets[list_offsets]).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text and the bytes they decode to."""
        ids = self.encode(texts)
        decoded = pa.chunked_array(
            [self.decode(ids[chunk]) for chunk in iter_slices(texts)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [ids, decoded.combine_chunks()], ["ids", "decoded"]
        )

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return token ids per distinct pre-token, the dictionary indices, and the text offsets."""
        pretokens, text_offsets = self._pretokens(texts)
        # Release the memory Arrow retains after pre-tokenizing; NumPy needs as much for the merges.
        pa.default_memory_pool().release_unused()
        vocab_ids = lookup_indices(pretokens.dictionary, self.tokens)
        is_token = vocab_ids >= 0
        merged = self._merge(pretokens.dictionary.filter(~is_token))
        singletons = pa.ListArray.from_arrays(
            np.arange(is_token.sum() + 1), vocab_ids[is_token]
        )
        order = (
            np.where(is_token, len(merged) + np.cumsum(is_token), np.cumsum(~is_token))
            - 1
        )
        encoded = pa.concat_arrays([merged, singletons]).take(order)
        return encoded, pretokens.indices, text_offsets

    def _pretokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        dictionary_arrays, counts = [], []
        for chunk in iter_slices(texts):
            pretokens, counts_per_text = split_pretokens(texts[chunk], self.kinds)
            dictionary_arrays.append(pretokens.dictionary_encode())
            counts.append(counts_per_text)
        return pa.concat_arrays(dictionary_arrays), lengths_to_offsets(
            np.concatenate(counts)
        )

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token, lowest rank first, until no pair can be merged."""
        sentinel = len(self.tokens)
        data, offsets = to_utf8_buffer(pretokens, gap=b" ")
        ids = self.byte_ids[data]
        ids[offsets[1:] - 1] = sentinel
        prev_ptr, next_ptr = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )
        pair_rank = self._byte_pair_ranks()[
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        ]
        pair_rank[offsets[1:] - 1] = pair_rank[offsets[1:] - 2] = sentinel

        queue = RankQueue(sentinel)
        for start in range(0, len(ids), _PUSH_BATCH_SIZE):
            positions = start + np.flatnonzero(
                pair_rank[start : start + _PUSH_BATCH_SIZE] < sentinel
            )
            queue.push(pair_rank[positions], positions.astype(np.int32))
        while queue:
            rank, pending = queue.pop()
            pending = pending[pair_rank[pending] == rank]
            if not len(pending):
                continue
            left = _drop_overlapping_pairs(np.sort(pending).astype(np.intp), next_ptr)
            right = next_ptr[left]
            prev_pos, next_pos = prev_ptr[left], next_ptr[right]
            prev_id = ids[prev_pos]
            # For adjacent merges, the second one's left neighbor is the token the first produces.
            adjacent = (next_pos[:-1] == left[1:]).nonzero()[0]
            prev_pos[adjacent + 1], prev_id[adjacent + 1] = left[adjacent], rank
            prev_rank = self._ranks(prev_id * np.int64(sentinel + 1) + rank)
            next_rank = self._ranks(ids[next_pos] + np.int64(rank * (sentinel + 1)))

            # If a merge creates a lower-rank pair, that pair must be merged before the batch resumes.
            preempting = (np.minimum(prev_rank, next_rank) < rank).nonzero()[0]
            if len(preempting):
                queue.push(pair_rank[pending], pending)
                left, right, prev_pos, next_pos, prev_rank, next_rank = (
                    values[: preempting[0] + 1]
                    for values in (
                        left,
                        right,
                        prev_pos,
                        next_pos,
                        prev_rank,
                        next_rank,
                    )
                )
            ids[left], ids[right] = rank, _TOMBSTONE
            next_ptr[left], prev_ptr[next_pos] = next_pos, left
            pair_rank[right], pair_rank[left], pair_rank[prev_pos] = (
                sentinel,
                next_rank,
                prev_rank,
            )
            next_rank[adjacent[adjacent < len(left) - 1]] = sentinel
            changed = np.concatenate(
                [prev_pos[prev_rank < sentinel], left[next_rank < sentinel]]
            )
            queue.push(pair_rank[changed], changed.astype(np.int32))

        is_token = (ids != _TOMBSTONE) & (ids != sentinel)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sum_runs(is_token, offsets)), ids[is_token]
        )

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        indices = self.pair_keys.searchsorted(keys)
        indices[self.pair_keys[indices] != keys] = -1
        return self.pair_ranks[indices]

    def _byte_pair_ranks(self) -> np.ndarray:
        keys = self.byte_ids[:, None] * np.int64(len(self.tokens) + 1) + self.byte_ids
        return self._ranks(keys.ravel())


def _drop_overlapping_pairs(positions: np.ndarray, next_ptr: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    overlaps = next_ptr[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(indices * np.concatenate([[True], ~overlaps]))
    return positions[(indices - run_start) % 2 == 0]
