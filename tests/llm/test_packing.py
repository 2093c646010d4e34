"""Tests for sequence packing: token coverage, bin capacity, and bin opening and downsizing."""

import random
from collections import defaultdict

from aidsift.llm import queries
from aidsift.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    compute_training_costs,
)
from tests.llm.support import table, sorted_rows

BIN_COSTS = {10: 14.0, 20: 22.0, 40: 50.0}
SCHEMA = "doc_id bigint, size bigint"


def collect_packed_pieces(spark, rows, **options):
    lengths_df = (
        table(spark, rows, SCHEMA)
        .drop("n_tokens")
        .withColumnRenamed("size", "n_tokens")
    )
    return pack_documents(lengths_df, **options).collect()


def validate_and_get_fill_ratio(pieces, costs) -> float:
    """Assert that pieces have no gaps or overlaps in documents or bins; return the fill ratio."""
    ranges_by_document = defaultdict(list)
    ranges_by_bin = defaultdict(list)
    for piece in filter(lambda piece: piece.length, pieces):
        ranges_by_document[piece.doc_id, piece.copy, piece.n_tokens].append(
            (piece.start, piece.length)
        )
        ranges_by_bin[piece.bin_id, piece.capacity].append(
            (piece.bin_offset, piece.length)
        )

    def get_contiguous_length(ranges):
        end = 0
        for start, length in sorted(ranges):
            assert start == end
            end += length
        return end

    assert all(
        get_contiguous_length(ranges) == key[-1]
        for key, ranges in ranges_by_document.items()
    )
    assert len(dict(ranges_by_bin.keys())) == len(ranges_by_bin)
    for (_, capacity), ranges in ranges_by_bin.items():
        assert capacity == min(
            size for size in costs if size >= get_contiguous_length(ranges)
        )
    return sum(piece.length for piece in pieces) / sum(
        capacity for _, capacity in ranges_by_bin
    )


def test_query_packs_all_documents_with_high_fill_ratio(spark, small_dir):
    pieces = queries.best_fit_packing(spark, small_dir).collect()
    token_counts = {
        row.doc_id: row.n_tokens for row in queries.byte_bpe(spark, small_dir).collect()
    }
    assert {piece.doc_id: piece.n_tokens for piece in pieces} == token_counts
    assert validate_and_get_fill_ratio(pieces, compute_training_costs()) > 0.97


def test_sharded_packing_handles_edge_cases_and_is_order_independent(spark):
    rng = random.Random(1)
    rows = [(n, rng.randrange(1, 30)) for n in range(600)] + [(7, 5)] * 300
    rows += [
        (None, 9),
        (None, 9),
        (700, None),
        (701, 0),
        (702, -4),
        (703, 40),
        (704, 4001),
    ]
    pieces = collect_packed_pieces(spark, rows, costs=BIN_COSTS, shard_pieces=200)
    assert sum(piece.start == 0 for piece in pieces) == len(rows)
    assert {p.doc_id for p in pieces if p.bin_id is None} == {700, 701, 702}
    assert validate_and_get_fill_ratio(pieces, BIN_COSTS) > 0.93
    assert sorted_rows(
        collect_packed_pieces(spark, rows[::-1], costs=BIN_COSTS, shard_pieces=200)
    ) == sorted_rows(pieces)
    assert collect_packed_pieces(spark, []) == []


def test_best_fit_picks_tightest_bin_opens_cheapest_and_downsizes():
    bins, offsets, capacities = pack_best_fit([25, 17, 11, 8, 3, 1], BIN_COSTS)
    assert bins.tolist() == [0, 1, 0, 2, 1, 2]
    assert offsets.tolist() == [0, 0, 25, 0, 17, 8]
    assert capacities.tolist() == [40, 20, 10]
    assert pack_best_fit([16, 16, 16, 9, 4, 4, 4], BIN_COSTS)[2].tolist() == [
        20,
        20,
        20,
        10,
    ]


def test_sequences_contain_each_token_once_and_are_right_padded(spark):
    rng = random.Random(3)
    schema = "doc_id bigint, token_ids array<int>"
    rows = [(n, rng.choices(range(99), k=rng.randrange(1, 60))) for n in range(40)]
    rows += [
        rows[0],
        (0, [1, 2]),
        (None, [3]),
        (50, None),
        (51, []),
        (52, list(range(4001))),
    ]
    expected = [
        (doc_id, start, token_ids[start : start + 40])
        for doc_id, token_ids in rows
        for start in range(0, len(token_ids or ()), 40)
    ]
    actual = []
    for sequence in build_sequences(
        table(spark, rows, schema), -1, BIN_COSTS
    ).collect():
        remaining = sequence.token_ids
        assert len(remaining) == sequence.capacity and sequence.capacity in BIN_COSTS
        for doc_id, start, length in sequence.pieces:
            actual.append((doc_id, start, remaining[:length]))
            remaining = remaining[length:]
        assert set(remaining) <= {-1}
    assert sorted_rows(actual) == sorted_rows(expected)
    assert build_sequences(table(spark, [], schema), -1).collect() == []
