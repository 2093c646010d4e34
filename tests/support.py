"""Test helpers for building small input tables and comparing results."""

import io
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from aidsift.queries.shared_sql import build_statement
from aidsift.sources.tables import SCHEMAS


def exhaustive(*values: object):
    """Return an opt-in test case that repeats a check on additional tables."""
    return pytest.param(*values, marks=pytest.mark.exhaustive)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to a folder, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet" / "part-0.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    """Read the rows of an input table as tuples."""
    return [
        tuple(r.values())
        for r in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in a folder."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def labelled_rows(folder: str) -> dict[int, list[str]]:
    """Return the labels of each stored message with at least one label, keyed by ``msg_seq``."""
    table = run_sql(
        build_statement("SELECT msg_seq, labels FROM store_rows WHERE label_sum > 0"),
        folder,
    )
    return dict(zip(*table.to_pydict().values()))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual.schema.simpleString() == expected_schema, (
        actual.schema,
        expected_schema,
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_types(df: DataFrame) -> set[str]:
    """Return the data types of all columns shuffled in a DataFrame's physical plan."""
    types = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            types |= {
                field.dataType().simpleString() for field in node.schema().fields()
            }
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return types


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def micro_f1(pairs: list[tuple[list[str], list[str]]]) -> float:
    """Compute the micro-averaged F1 score of ``(actual, predicted)`` label lists."""
    true_positives = sum(
        len(set(actual) & set(predicted)) for actual, predicted in pairs
    )
    return (
        2
        * true_positives
        / sum(len(actual) + len(predicted) for actual, predicted in pairs)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda r: [f"{v:.9g}" if isinstance(v, float) else repr(v) for v in r]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-14)
    return found == wanted


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
