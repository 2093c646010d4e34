"""A priority queue over small integer ranks, with a bucket of positions per rank."""

import numpy as np

_WORD_SHIFT = 6
_BIT_INDEX_MASK = 2**_WORD_SHIFT - 1


class RankQueue:
    """A bucket queue that finds the lowest non-empty bucket in a few steps, regardless of size.

    Buckets are indexed by a hierarchical bitmap. The bottom level has one bit per rank, packed
    into 64-bit words. Each higher level has one bit per word below it, up to a single root word.
    """

    def __init__(self, capacity: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or capacity > 1:
            capacity = (capacity + _BIT_INDEX_MASK) >> _WORD_SHIFT
            self._levels.append([0] * capacity)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        run_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            lowest_set_bit = (level[rank] & -level[rank]).bit_length() - 1
            rank = rank << _WORD_SHIFT | lowest_set_bit
        idx = rank
        for level in self._levels:
            level[idx >> _WORD_SHIFT] ^= 1 << (idx & _BIT_INDEX_MASK)
            idx >>= _WORD_SHIFT
            if level[idx]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            level[rank >> _WORD_SHIFT] |= 1 << (rank & _BIT_INDEX_MASK)
            rank >>= _WORD_SHIFT
