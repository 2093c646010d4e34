"""Find the few hash keys in a very large set that are shared by multiple owners."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aidsift.cluster import get_target_partitions
from aidsift.llm.text_bytes import to_binary_array, mix64, is_run_start, to_utf8_buffer

_SHARD_ENTRIES = 1_000_000
_ALONE, _LOWEST, _LATER = range(3)

Entries = tuple[np.ndarray, np.ndarray]


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[Entries]],
    expected_entries: int,
) -> DataFrame:
    """Return ``key``, ``owner`` and ``is_lowest`` for every entry whose key has multiple owners.

    ``extract_entries`` yields the 64-bit keys and owners for a batch of ``df``, and
    ``expected_entries`` estimates their total count. Most keys have a single owner, so entries are
    shuffled as packed arrays and only shared ones are expanded into rows. Each batch sends one
    entry per key to that key's shard and salts the rest, which are already resolved, so hot keys
    do not cause skew. An entry that appears in multiple batches may be returned more than once.
    """
    num_shards = max(
        math.ceil(expected_entries / _SHARD_ENTRIES),
        4 * get_target_partitions(df.sparkSession),
    )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, owners = (
                np.concatenate(arrays).view(np.int64)
                for arrays in zip(*extract_entries(batch))
            )
            keys, owners, states = _resolve_lowest_owners(
                keys, owners, np.full(len(keys), _ALONE, np.uint8)
            )
            salted_hashes = mix64((keys + owners * (states == _LATER)).view(np.uint64))
            shard_ids = (salted_hashes % np.uint64(num_shards)).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
            offsets = np.append(shard_starts, len(order))
            packed = [
                to_binary_array(values[order], offsets)
                for values in (keys, owners, states)
            ]
            columns = [
                shard_ids[order[shard_starts]].astype(np.int64),
                *(p.cast("binary") for p in packed),
            ]
            yield pa.record_batch(columns, ["shard", "keys", "owners", "states"])

    def filter_shared_entries(shard: pa.Table) -> pa.Table:
        keys, owners, states = (
            to_utf8_buffer(shard[name].combine_chunks())[0]
            for name in ("keys", "owners", "states")
        )
        keys, owners, states = _resolve_lowest_owners(
            keys.view(np.int64), owners.view(np.int64), states
        )
        entries = pa.table(
            {"key": keys, "owner": owners, "is_lowest": states == _LOWEST}
        )
        return entries.filter(states != _ALONE)

    sharded_df = df.mapInArrow(
        partition_entries, "shard bigint, keys binary, owners binary, states binary"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        filter_shared_entries, "key bigint, owner bigint, is_lowest boolean"
    )


def _resolve_lowest_owners(
    keys: np.ndarray, owners: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep one candidate entry per key, for its lowest owner, and mark other owners ``_LATER``."""
    is_candidate = states != _LATER
    order = np.flatnonzero(is_candidate)[np.argsort(keys[is_candidate])]
    key_starts = np.flatnonzero(is_run_start(keys[order]))
    lowest_owners = np.minimum.reduceat(owners[order], key_starts)
    is_later = owners[order] != np.repeat(
        lowest_owners, np.diff(key_starts, append=len(order))
    )
    is_shared = np.logical_or.reduceat(
        is_later | (states[order] == _LOWEST), key_starts
    )
    later_indices = np.concatenate([order[is_later], np.flatnonzero(~is_candidate)])
    new_states = np.append(
        np.where(is_shared, _LOWEST, _ALONE), np.full(len(later_indices), _LATER)
    )
    return (
        np.append(keys[order[key_starts]], keys[later_indices]),
        np.append(lowest_owners, owners[later_indices]),
        new_states.astype(np.uint8),
    )
