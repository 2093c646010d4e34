"""Read CSV files from a file system into numbered records.

Spark's CSV reader does not number records and cannot split files with quoted line breaks.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from aidsift.cluster import materialize
from aidsift.functions import csv_text
from aidsift.functions.expressions import make_constant_lookup
from aidsift.operators.joins import force_shuffle_join
from aidsift.sources.folders import FileInfo
from aidsift.sources.uploads import split_uploads

MAX_WHOLE_FILE_BYTES = 64 * 2**20
_BLOCK_KEY = ["upload_id", "block"]


def read_records(
    spark: SparkSession,
    files: Sequence[FileInfo],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return one row per CSV ``record``, numbered by file (``upload_id``) and ``record_no``.

    Small files are read whole. Large files are read line by line across multiple tasks, with the
    same result.
    """
    uploads = dict(enumerate(files, start=1))
    small_files = {
        n: file for n, file in uploads.items() if file.size <= max_whole_file_bytes
    }
    large_files = {n: file for n, file in uploads.items() if n not in small_files}
    records = spark.createDataFrame(
        [], "upload_id bigint, record_no bigint, record string"
    )
    if small_files:
        records = records.union(
            split_uploads(_read_text(spark, small_files, wholetext=True), "value")
        )
    if large_files:
        records = records.union(
            _merge_multiline_records(_read_text(spark, large_files, lineSep="\n"))
        )
    return records


def _read_text(
    spark: SparkSession, uploads: Mapping[int, FileInfo], **options
) -> DataFrame:
    lookup_upload_id = make_constant_lookup(
        {file.path: n for n, file in uploads.items()}, "bigint"
    )
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return spark.read.text([file.path for file in uploads.values()], **options).select(
        lookup_upload_id(path).alias("upload_id"),
        col("_metadata.file_block_start").alias("block"),
        "value",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line that starts inside quotes continues the previous record."""
    record_lines = _add_quote_state(lines).filter(
        r"in_quotes OR value NOT IN ('', '\r')"
    )
    record_lines = record_lines.selectExpr(
        *_BLOCK_KEY, "line", "value", "int(NOT in_quotes) AS starts"
    )
    record_text = array_join(
        sort_array(collect_list(struct("line", "value"))).value, "\n"
    )
    return (
        _aggregate_preceding_lines(record_lines, "starts", F.sum, operator.add)
        .selectExpr("*", "starts_before + starts - 1 AS record_no")
        .filter("record_no > 0")
        .groupBy("upload_id", "record_no")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
    )


def _add_quote_state(lines: DataFrame) -> DataFrame:
    """Add an increasing ``line`` number and an ``in_quotes`` flag for the start of each line.

    Each line is parsed from both initial states, outside and inside quotes, to determine whether
    it preserves the state, toggles it, or resets it to a fixed value. A line's initial state is
    the value from the most recent reset, with all later toggles applied. A quote that is never
    closed is treated as literal text.
    """
    value = col("value")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("read_order")
    transitions = materialize(
        lines.withColumn("read_order", monotonically_increasing_id())
    ).select(
        *_BLOCK_KEY,
        "value",
        # A block of n bytes has at most n + 1 lines, so this increases monotonically in a file.
        (2 * col("block") + row_number().over(block_window)).alias("line"),
        csv_text.has_unclosed_quote(value).cast("int").alias("from_outside"),
        csv_text.has_unclosed_quote(concat(lit('"'), value))
        .cast("int")
        .alias("from_inside"),
    )
    toggles = transitions.selectExpr("*", "int(from_outside > from_inside) AS flips")
    resets = _aggregate_preceding_lines(
        toggles, "flips", F.sum, operator.add
    ).withColumn(
        "setting",
        expr(
            "if(from_outside = from_inside, 2 * line + (from_outside + flips_before) % 2, 0)"
        ),
    )
    states = _aggregate_preceding_lines(resets, "setting", F.max, greatest)
    block_last_closing = F.max(
        when(csv_text.can_close_quotes(value), col("line")).otherwise(0)
    )
    last_closing = (
        F.max(block_last_closing)
        .over(Window.partitionBy("upload_id"))
        .alias("last_closing")
    )
    return states.join(
        force_shuffle_join(states.groupBy(_BLOCK_KEY).agg(last_closing)), _BLOCK_KEY
    ).withColumn(
        "in_quotes",
        expr("(setting_before + flips_before) % 2 = 1 AND line <= last_closing"),
    )


def _aggregate_preceding_lines(
    lines: DataFrame,
    col_name: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[..., Column],
) -> DataFrame:
    """Add ``<col_name>_before``: ``agg_fn`` over a file's preceding lines, computed blockwise."""
    lines = materialize(lines)
    output_col = f"{col_name}_before"
    file_window = Window.partitionBy("upload_id").orderBy("block")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")

    def agg_preceding(window: Window) -> Column:
        return nvl(
            agg_fn(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    block_aggs = lines.groupBy(_BLOCK_KEY).agg(agg_fn(col_name).alias(col_name))
    joined = lines.join(
        force_shuffle_join(
            block_aggs.select(*_BLOCK_KEY, agg_preceding(file_window).alias(output_col))
        ),
        _BLOCK_KEY,
    )
    return joined.withColumn(
        output_col, combine_fn(col(output_col), agg_preceding(block_window))
    )
