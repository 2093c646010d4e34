"""Tests that streams match batch results for any batching, arrival order, restart or replay."""

import random
from pathlib import Path

import pytest

from aidsift import cli
from aidsift.queries import streams_sql
from aidsift.sources.tables import Tables
from aidsift.streaming.inbox import CleanInbox, GenreCounts
from aidsift.streaming.live_table import LiveTable
from tests import odd_tables
from tests.support import (
    assert_same_table,
    exhaustive,
    read_rows,
    run_sql,
    session_settings,
    write_rows,
    write_tables,
)

CASES = {
    "clean-inbox": (["inbox"], streams_sql.CLEANED_INBOX),
    "genre-counts": (["inbox"], streams_sql.HOURLY_GENRE_COUNTS),
    "top-words": (["inbox"], streams_sql.DAILY_TOP_WORDS),
    "labels": (["message_categories"], streams_sql.CURRENT_LABELS),
    "store": (["messages", "message_categories"], streams_sql.LIVE_STORE),
    "flag-counts": (["prediction_log"], streams_sql.DAILY_FLAG_COUNTS),
    "confusion": (["prediction_log", "message_categories"], streams_sql.LIVE_CONFUSION),
}
NUM_BATCHES = 3


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a micro-batch is written."""
    last_commit = max((output_dir / "progress" / "commits").glob("[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("live_table", CASES)
@pytest.mark.parametrize("tables", ["odd_dir", exhaustive("small_dir")])
def test_streaming_result_matches_batch_result(
    spark, request, tmp_path, tables, live_table
):
    source_dir, (streamed_tables, sql) = (
        request.getfixturevalue(tables),
        CASES[live_table],
    )
    rows = {name: read_rows(source_dir, name) for name in odd_tables.ROWS_BY_TABLE}
    input_dir = write_tables(
        tmp_path / "in", **{n: r for n, r in rows.items() if n not in streamed_tables}
    )
    for name in streamed_tables:
        random.Random(5).shuffle(rows[name])

    for batch_index in range(NUM_BATCHES):
        for name in streamed_tables:
            path = (
                tmp_path / "in" / f"{name}.parquet" / f"delivery-{batch_index}.parquet"
            )
            write_rows(path, name, rows[name][batch_index::NUM_BATCHES])
        if batch_index == NUM_BATCHES - 1:
            delete_last_commit(tmp_path / "out")
        cli.main(["watch", live_table, input_dir, str(tmp_path / "out")])
        job_class, _ = cli.LIVE_TABLES[live_table]
        assert_same_table(
            job_class(spark, str(tmp_path / "out")).result(), run_sql(sql, input_dir)
        )


def test_messages_without_text_are_quarantined_and_counted(spark, odd_dir, tmp_path):
    job = CleanInbox(spark, str(tmp_path))
    query = job.start(Tables(spark, odd_dir).stream("inbox"), stop_words=[])
    query.awaitTermination()
    assert [row.inbox_id for row in job.set_aside().collect()] == [2]
    assert query.lastProgress.observedMetrics["inbox"]["without_text"] == 1


def test_messages_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    first, second = odd_tables.ROWS_BY_TABLE["inbox"][:2]
    input_dir = write_tables(tmp_path / "in", inbox=[first] * 30_000 + [second])
    job = GenreCounts(spark, str(tmp_path / "out"))
    query = job.start(Tables(spark, input_dir).stream("inbox"))
    query.awaitTermination()
    assert sum(row.message_count for row in job.result().collect()) == 2
    (dedupe_state,) = (
        s for s in query.lastProgress.stateOperators if s.operatorName == "dedupe"
    )
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10


def test_live_table_keeps_latest_rows_across_compactions_and_replays(spark, tmp_path):
    table = LiveTable(
        spark, str(tmp_path), "id bigint, version bigint", ("id",), fan_in=2
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4):
        batch_df = spark.createDataFrame(
            [(batch_id, batch_id), (9, batch_id)], table.schema
        )
        table.apply(batch_df, batch_id)
        if batch_id == 3:
            assert dict(table.read(before=3).collect()) == {0: 0, 1: 1, 2: 2, 9: 2}
    (tmp_path / "batches-000000005-000000005").mkdir()
    (tmp_path / "batches-000000005-000000005" / "unfinished.parquet").write_bytes(b"")

    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 9: 4}
    assert dict(table.read(ids=spark.range(4, 10)).collect()) == {4: 4, 9: 4}
    assert table.read(ids=spark.range(0)).collect() == []
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {
        "batches-000000000-000000003",
        "batches-000000004-000000004",
    }


def test_compaction_limits_directory_count_for_unkeyed_table(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), "n bigint", fan_in=3)
    for batch_id in range(19):
        table.apply(
            spark.range(batch_id, batch_id + 2, numPartitions=1).toDF("n"), batch_id
        )
    assert sorted(row.n for row in table.read().collect()) == sorted(
        [*range(19), *range(1, 20)]
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_small_id_lookup_avoids_full_table_scan(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), "id bigint, version bigint", ("id",))
    table.apply(
        spark.range(1_000_000).selectExpr("id", "id AS version").repartition(1), 0
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(ids=spark.range(5, 1_000_000, 400_000))
        assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
