"""Tests for line deduplication against SQL and Python references, and for its sorted-run index."""

import math
import random
from collections import defaultdict

import pytest

from aidsift.llm import queries, queries_sql
from aidsift.llm.line_dedup import remove_repeated_lines, remove_seen_lines
from aidsift.llm.sorted_runs import SortedRuns
from tests.llm.support import (
    create_documents_df,
    lower,
    generate_text,
    run_sql,
    sorted_rows,
)
from tests.support import assert_same_table, physical_plan, session_settings

BOILERPLATE_LINE = "All rights reserved by the owner"


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\v\f\r")

    def null_safe_id(doc_id):
        return -math.inf if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(null_safe_id(doc_id))
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), null_safe_id(doc_id))
            == null_safe_id(doc_id)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.LINE_DEDUP_SQL, small_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(queries.line_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_reference_across_batch_counts(spark, batches):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 6) for seed in range(60)]
    rows = [(n, "\n".join(rng.choices(line_pool, k=4))) for n in range(-20, 20)]
    rows += [
        (30, None),
        (31, ""),
        (32, "\n\n"),
        (None, BOILERPLATE_LINE),
        (None, f"{BOILERPLATE_LINE}\nend"),
    ]
    rows += [
        (33, f"\t {BOILERPLATE_LINE.upper()}\r\n"),
        (33, f"own\n{BOILERPLATE_LINE}"),
        (33, f"own\n{BOILERPLATE_LINE}"),
    ]
    rows += [
        (40, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (35, "\n".join([BOILERPLATE_LINE, "short"] * 20_000)),
    ]
    rows += [(n, f"{'é' * 19}\n{'éÉ'[n % 2] * 20}\n{'😀' * 20}") for n in range(41, 45)]
    result = remove_repeated_lines(create_documents_df(spark, rows), batches=batches)
    actual = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted_rows(actual) == sorted_rows(reference_line_dedup(rows))
    assert "line_hash" in result.columns
    assert "EvalPython" not in physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_sorted_runs_keep_first_occurrence_and_compact_by_level(spark):
    with SortedRuns(spark, "id") as runs:
        for batch in range(5):
            runs.add_unseen(
                spark.range(3 * batch + 3).selectExpr("id", f"{batch} AS batch")
            )
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        assert sorted(runs.rows().collect()) == [(n, n // 3) for n in range(15)]
    assert not [
        t for t in spark.catalog.listTables() if t.name.startswith("sorted_run")
    ]


def test_incremental_dedup_removes_seen_lines_and_is_idempotent_on_replay(
    spark, tmp_path
):
    index_dir = tmp_path / "the crawl's index"
    menu_line = generate_text(1, 6)

    def deduplicate_batch(*rows):
        result = remove_seen_lines(
            create_documents_df(spark, rows), str(index_dir), fan_in=2
        )
        return sorted_rows(result.select("doc_id", "text").collect())

    first_batch = [
        (5, f"a\n{BOILERPLATE_LINE}"),
        (6, BOILERPLATE_LINE),
        (6, BOILERPLATE_LINE),
        (7, None),
    ]
    expected = [(5, "a"), (6, BOILERPLATE_LINE), (6, BOILERPLATE_LINE), (7, "")]
    assert deduplicate_batch(*first_batch) == expected
    assert deduplicate_batch() == []
    # Simulate a truncated manifest left by an interrupted writer.
    (index_dir / "manifest-3.json").write_text('{"levels": [["sorted_')
    assert deduplicate_batch(
        (9, f"{BOILERPLATE_LINE.upper()}\n{menu_line}"), (None, menu_line)
    ) == [(9, menu_line), (None, "")]
    assert deduplicate_batch(*first_batch) == expected


def test_persisted_runs_keep_bucketing_and_avoid_shuffle_when_reopened(spark, tmp_path):
    with SortedRuns(spark, "id", folder=str(tmp_path)) as runs:
        runs.add_unseen(spark.range(50))
    more_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": "67"})
    with more_partitions, SortedRuns(spark, "id", folder=str(tmp_path)) as runs:
        runs.add_unseen(spark.range(40, 60))
        matched_df = runs.matching(spark.range(45, 70))
        assert physical_plan(matched_df).count("Bucketed: true") == 2
        assert sorted(row.id for row in matched_df.collect()) == list(range(45, 60))
