"""Tests for CSV parsing and the load jobs. All text, including corrupted text, is synthetic."""

import csv
import io
import json
import random
from unittest.mock import Mock

import pytest

from aidsift import cli
from aidsift.functions.label_sets import VALID_ITEM_PATTERN
from aidsift.operators.consolidation import consolidate
from aidsift.plans import load
from aidsift.plans.overview import refresh_charts
from aidsift.plans.train import read_training_set
from aidsift.queries import inputs, loading
from aidsift.sources import csv_files, folders, store, uploads
from aidsift.sources.schemas import SchemaError
from aidsift.sources.tables import Tables
from tests import odd_tables
from tests.support import physical_plan, session_settings, write_tables

SPECIAL_CHARS = [
    '"',
    '"',
    "\\",
    ",",
    "\n",
    "\r\n",
    "\r",
    "\x00",
    " ",
    "a",
    "#",
    "\ufeff",
    "é",
    "😢",
]


def make_special_char_rows(count: int) -> list[tuple[int, str, str]]:
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(7)))
        for _ in range(2 * count)
    ]
    return list(zip(range(count), texts[:count], texts[count:]))


def build(spark, input_dir, store_path):
    tables = Tables(spark, input_dir)
    paths = tables.path("messages"), tables.path("message_categories")
    return load.build_store(spark, *paths, str(store_path), ["the"])


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20], ids=["by_line", "whole"])
def test_read_records_round_trips_csv_writer_output(spark, tmp_path, whole_file_bytes):
    rows = make_special_char_rows(1500)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("\ufeffid", "message", "original"), (), *rows])
    for name in ("a b+c%20.csv", "z.csv"):
        (tmp_path / name).write_bytes(buffer.getvalue().encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        files = folders.matching(spark, f"{tmp_path}/*.csv")
        parsed_df = uploads.parse_messages(
            csv_files.read_records(spark, files, whole_file_bytes)
        )
        actual = parsed_df.select(
            "upload_id", "record_no", "id", "message", "original"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(u, n + 1, n, a or None, b or None) for u in (1, 2) for n, a, b in rows]
    assert sorted(map(tuple, actual)) == expected


def test_malformed_quotes_parse_identically_in_line_and_whole_file_modes(
    spark, tmp_path
):
    rng = random.Random(8)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "ab"]
    bodies = [
        '1,need a 5" pipe,,direct\n2,b,,news\n3,"c\nd",,news\n4,"open,,news\n5,""'
    ]
    bodies += ["".join(rng.choices(tokens, k=400)) for _ in range(12)]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index:02d}.csv").write_bytes(f"id,message\n{body}\n".encode())
    files = folders.matching(spark, f"{tmp_path}/*.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        by_line, by_file = (
            csv_files.read_records(spark, files, n).collect() for n in (0, 2**20)
        )
    assert sorted(by_line) == sorted(by_file)
    assert sum(row.upload_id == 1 for row in by_line) == 5


def test_counts_are_reported_even_if_no_row_is_stored(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", messages=[(1, 1, None, None, "news")])
    assert build(spark, input_dir, tmp_path / "store") == load.LoadReport(1, 1, 0, 0, 0)


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = make_special_char_rows(3000)
    df = spark.createDataFrame(rows, "n bigint, a string, b string")
    store.write_csv(df, str(tmp_path / "out"))
    actual = store.read_csv(spark, str(tmp_path / "out"), df.schema).collect()
    assert sorted(map(tuple, actual)) == [(n, a or None, b or None) for n, a, b in rows]
    files = (
        io.StringIO(p.read_bytes().decode(), newline="")
        for p in tmp_path.glob("out/*.csv")
    )
    records = [record for file in files for record in csv.DictReader(file)]
    assert sorted((int(r["n"]), r["a"], r["b"]) for r in records) == rows


def read_exported_records(export_dir) -> list[list[tuple[str, str]]]:
    files = (
        io.StringIO(p.read_bytes().decode(), newline="")
        for p in export_dir.glob("*.csv")
    )
    return sorted(
        list(record.items()) for file in files for record in csv.DictReader(file)
    )


def test_export_plan_has_one_messages_scan_and_one_join(spark, odd_dir, monkeypatch):
    write_csv_spy = Mock(wraps=store.write_csv)
    monkeypatch.setattr(store, "write_csv", write_csv_spy)
    loading.export_store_csv(spark, odd_dir)
    plan = physical_plan(write_csv_spy.call_args.args[0])
    assert plan.count("ReadSchema: struct<msg_seq") == 1
    assert plan.count(") SortMergeJoin") == 1


def test_consolidate_with_row_numbers_scans_messages_three_times(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages_df = tables.messages.mapInArrow(count_rows, tables.messages.schema)
    consolidate(messages_df, tables.categories, ["the"], numbered=True).collect()
    assert rows_read.value == 3 * len(odd_tables.TEXTS)


def test_edge_case_export_from_inputs_matches_export_from_store(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store_df = spark.read.parquet(inputs.materialize_store(tables))
    load.export_csv(store_df, tables.messages, str(tmp_path / "from_store"))
    loading.export_store_csv(spark, odd_dir, str(tmp_path / "from_inputs"))
    records = read_exported_records(tmp_path / "from_inputs")
    assert len(records) == sum(text is not None for text in odd_tables.TEXTS)
    assert records == read_exported_records(tmp_path / "from_store")


def test_load_csv_command_writes_store_csv_export_and_quarantine(
    spark, odd_dir, tmp_path
):
    _, messages_csv, labels_csv = odd_tables.ROWS_BY_TABLE["csv_uploads"][0]
    (tmp_path / "m.csv").write_bytes(messages_csv.encode())
    (tmp_path / "l.csv").write_bytes(labels_csv.encode())
    store_path = str(tmp_path / "store")
    command = ["load-csv", f"{tmp_path}/m.csv", f"{tmp_path}/l.csv", store_path]
    for _ in range(2):
        cli.main([*command, "--dictionaries", odd_dir])

    store_df = spark.read.parquet(store_path)
    assert "id" not in store_df.columns
    flags_df = store_df.select("record_no", "Cat_high_water", "Cat_water", "label_sum")
    expected = [(1, 1, 1, 2), (2, 1, 1, 2), (5, 0, 0, 0), (6, 0, 1, 1), (8, 0, 0, 0)]
    assert sorted(map(tuple, flags_df.collect())) == expected
    quarantine_df = spark.read.parquet(f"{store_path}_quarantine/messages").select(
        "record_no", "problem"
    )
    assert dict(quarantine_df.collect()) == {3: "surplus fields", 4: "id is no integer"}
    assert spark.read.parquet(f"{store_path}_quarantine/categories").count() == 2
    schema = store_df.withColumnRenamed("msg_seq", "row_index").schema
    export_df = store.read_csv(spark, f"{store_path}_csv", schema)
    assert sorted(row.row_index for row in export_df.collect()) == [0, 1, 4, 5, 7]
    assert read_training_set(spark, store_path).labelled_rows == 3


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-csv", "m.csv", "l.csv", "--dictionaries", "d"],
        ["load-csv", "m.csv", "l.csv", "store", "surplus", "--dictionaries", "d"],
        ["train", "store", "model", "surplus", "--dictionaries", "d"],
        [],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_mismatched_file_counts_are_rejected(spark, tmp_path):
    (tmp_path / "m.csv").write_text("id\n")
    with pytest.raises(ValueError, match="as many label files"):
        load.load_csv_files(
            spark, f"{tmp_path}/m*", f"{tmp_path}/l*", f"{tmp_path}/store", []
        )


def test_rebuild_overwrites_store_rows_and_label_columns(spark, odd_dir, tmp_path):
    assert build(spark, odd_dir, tmp_path / "store") == load.LoadReport(20, 1, 19, 0, 9)
    new_input_dir = write_tables(
        tmp_path / "later",
        messages=[(1, 1, "Cold nights", None, "news")],
        message_categories=[(1, 1, "frost-1")],
    )
    build(spark, new_input_dir, tmp_path / "store")
    (row,) = spark.read.parquet(str(tmp_path / "store"), mergeSchema=True).collect()
    assert [name for name in row.asDict() if name.startswith("Cat_")] == ["Cat_frost"]
    assert (row.Cat_frost, row.cleaned_message) == (1, "cold night")


def test_invalid_input_schema_is_rejected_before_writing(spark, tmp_path):
    spark.range(1).selectExpr("id", "'1' AS msg_seq").write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    with pytest.raises(
        SchemaError, match="msg_seq must be bigint but is string.*genre .* missing"
    ):
        build(spark, str(tmp_path), tmp_path / "store")
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_writers_do_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    for write in (store.replace_table, store.write_csv):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_training_set_does_not_depend_on_column_order(spark, odd_dir, tmp_path):
    build(spark, odd_dir, tmp_path / "a")
    store_df = spark.read.parquet(str(tmp_path / "a"))
    store_df.select(store_df.columns[::-1]).write.parquet(str(tmp_path / "b"))
    original, reordered = (
        read_training_set(spark, str(tmp_path / name)) for name in "ab"
    )
    assert original.labels == reordered.labels
    assert sorted(original.rows.collect()) == sorted(reordered.rows.collect())
    assert (original.stored_rows, original.labelled_rows) == (19, original.rows.count())


def test_refresh_charts_overwrites_series_in_display_order(
    spark, odd_dir, small_dir, tmp_path
):
    for input_dir in (odd_dir, small_dir):
        tables = Tables(spark, input_dir)
        refresh_charts(tables.messages, tables.categories, str(tmp_path))

    def read_series(chart, field):
        files = sorted((tmp_path / chart).glob("*.json"))
        return [
            json.loads(line)[field]
            for f in files
            for line in f.read_text().splitlines()
        ]

    assert read_series("genre", "bucket") == sorted(set(read_series("genre", "bucket")))
    amounts = read_series("label_count", "amount")
    assert amounts == sorted(amounts, reverse=True)
    assert sum(amounts) == tables.messages.filter("message IS NOT NULL").count()


def test_ingest_categories_validates_items_lazily(spark, tmp_path, monkeypatch):
    plans, original_materialize = [], load.materialize

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(load, "materialize", materialize_spy)
    rows = [(1, 1, "5,water-1;Meals-1;"), (1, 2, "x,water-1"), (1, 3, "6,NA")]
    records_df = spark.createDataFrame(
        rows, "upload_id bigint, record_no bigint, record string"
    )
    accepted_df = load.ingest_categories(records_df, str(tmp_path / "bad"))
    assert plans and not any(VALID_ITEM_PATTERN in plan for plan in plans)
    assert [row.invalid_items for row in sorted(accepted_df.collect())] == [
        2,
        None,
        None,
    ]
