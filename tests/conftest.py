"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest

from aidsift.session import build_session
from aidsift.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def few_labels_dir(tmp_path_factory, medium_dir):
    """Write a copy of the medium dataset restricted to a subset of its labels."""
    label_prefixes = ("asks_help-", "lone_minor-", "meals-", "water-", "windstorm-")
    rows_by_table = {table: read_rows(medium_dir, table) for table in SCHEMAS}
    rows_by_table["message_categories"] = [
        (
            *keys,
            categories
            and ";".join(
                item
                for item in categories.split(";")
                if item.startswith(label_prefixes)
            ),
        )
        for *keys, categories in rows_by_table["message_categories"]
    ]
    return write_tables(tmp_path_factory.mktemp("few_labels"), **rows_by_table)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.ROWS_BY_TABLE)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
