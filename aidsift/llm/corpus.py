"""Helpers for reading corpus tables and joining results back to their rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from aidsift.cluster import get_core_count
from aidsift.llm.text_bytes import SLICE_BYTES, iter_slices
from aidsift.sources import folders

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SMALL_FILE_BYTES = 256 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across all cores if it is only a few small files."""
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    files = df.inputFiles()
    num_cores = get_core_count(spark)
    if 2 * len(files) > num_cores:
        return df
    total_bytes = sum(
        status.size for file in files for status in folders.matching(spark, file)
    )
    return df.repartition(num_cores) if total_bytes < _SMALL_FILE_BYTES else df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: pa.Schema,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns output columns, to slices of about ``max_bytes`` of ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], max_bytes):
                yield pa.record_batch(func(batch[chunk]), schema=schema)

    return df.mapInArrow(apply, from_arrow_schema(schema))


def join_as_struct(
    docs: DataFrame, results: DataFrame, col_name: str, **join_keys: Column
) -> DataFrame:
    """Left join ``results`` on ``join_keys``, adding the matching row as the struct ``col_name``.

    The join is null-safe. Results are much smaller than the documents, so a shuffle hash join
    builds on the results and streams the documents without sorting them.
    """
    struct_df = results.select(struct("*").alias(col_name)).hint("shuffle_hash")
    conditions = [
        value.eqNullSafe(col(col_name)[key]) for key, value in join_keys.items()
    ]
    return docs.drop(col_name).join(struct_df, conditions, "left")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing input columns of the same names."""
    names = df.select(struct_col).schema[0].dataType.names
    return df.withColumn(names[0], struct_col).withColumns(
        {n: col(names[0])[n] for n in names}
    )
