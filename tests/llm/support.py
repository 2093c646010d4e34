"""Synthetic corpus builders and reference implementations shared by the operator tests."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to in is it was for on as with".split()
_SYLLABLES = "ka lo mi ren tus bel or wa sti né gar po".split()

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """line line_hash n_dropped n_words kept quality owner key count row _salt component_id
    spans n_tokens start length shard removed point digest word""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic text. Texts from different seeds share no long phrases."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with a null column per conflicting name."""
    rows = spark.createDataFrame(list(rows), schema).coalesce(3)
    return rows.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(None).cast("string"))
    ).cache()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, "doc_id bigint, text string")


def sorted_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def read_column(data_dir: str, table_name: str, key: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict indexed by the ``key`` column."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(sql).to_arrow_table()
