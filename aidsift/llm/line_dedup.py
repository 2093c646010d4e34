"""Deduplicate lines shared by many documents, such as menus and notices. Runs entirely in the JVM.

Documents are processed in batches by descending id. Each batch inserts the lines that are not yet
in the sorted runs of earlier batches, so every line is assigned to the highest-id document that
contains it (its ``keeper``). Occurrences in other documents are duplicates, and are removed if
enough documents contain the line.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.llm.corpus import WHITESPACE, join_as_struct, select_id_and_text
from aidsift.llm.sorted_runs import SortedRuns
from aidsift.operators.joins import lookup_join, force_shuffle_join

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Lines are compared after stripping ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that appears in ``min_documents`` or more documents is kept only in
    the document with the highest ``doc_id``, where all its occurrences are kept. ``batches`` and
    ``fan_in`` tune execution and do not affect the result.

    Each input row produces one output row. Null or empty text counts as one empty line and is
    returned as an empty string. Text is never truncated. Rows that share a ``doc_id`` count as one
    document, as do all rows with a null id, which rank lowest. Other columns pass through unless
    their names collide with an added column.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    with SortedRuns(docs.sparkSession, "line_hash", fan_in) as line_index:
        for batch in _split_by_id_range_desc(lines, batches):
            line_index.add_unseen(_select_line_keepers(batch))
        duplicates = _find_duplicate_lines(lines, line_index.rows())

    doc_counts = (
        duplicates.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    frequent_lines = doc_counts.filter(col("count") + 1 >= min_documents).select(
        "line_hash"
    )
    return _remove_duplicate_lines(
        docs,
        lookup_join(
            duplicates, frequent_lines, "line_hash", salt_by="doc_id", how="semi"
        ),
    )


def remove_seen_lines(
    batch: DataFrame, index: str, min_chars: int = 20, fan_in: int = 4
) -> DataFrame:
    """Incremental version of ``remove_repeated_lines`` for one batch of a growing corpus.

    The sorted runs are persisted in the ``index`` directory, and earlier texts are never reread.
    Since earlier results cannot be changed either, a line is kept in the highest-id document of
    the first batch that contains it and removed from every other document. Ids must be unique
    across batches. Replaying a batch, for example after a crash, is idempotent, so this is safe to
    call from a stream's ``foreachBatch``. An empty batch returns no rows.
    """
    lines = materialize(_hash_lines(batch, min_chars))
    with SortedRuns(batch.sparkSession, "line_hash", fan_in, index) as line_index:
        line_index.add_unseen(_select_line_keepers(lines))
        return _remove_duplicate_lines(
            batch,
            _find_duplicate_lines(
                lines, line_index.matching(_select_line_keepers(lines))
            ),
        )


def _select_line_keepers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))


def _find_duplicate_lines(lines: DataFrame, keepers: DataFrame) -> DataFrame:
    """Return the line occurrences outside their ``keeper`` document.

    The id is part of the join key, so frequent lines do not cause partition skew.
    """
    keepers = keepers.withColumnRenamed("line_hash", "claim")
    join_condition = [col("line_hash") == col("claim"), expr("doc_id <=> keeper")]
    return materialize(lines.join(force_shuffle_join(keepers), join_condition, "anti"))


def _remove_duplicate_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    lines_to_drop = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("line_nos")
    )
    joined = join_as_struct(
        docs, lines_to_drop, "n_dropped", doc_id=col("doc_id"), text_hash=_text_hash()
    )
    return _drop_lines_by_number(joined, col("n_dropped.line_nos"))


def _text() -> Column:
    return coalesce("text", lit(""))


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(_text())


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and 128-bit hash of each line of at least ``min_chars`` code points."""
    lines = (
        select_id_and_text(docs)
        .withColumn("text_hash", _text_hash())
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_chars)
    )
    is_ascii = length("line") == octet_length("line")
    normalized = when(is_ascii, lower("line")).otherwise(
        translate("line", _UPPER, _UPPER.lower())
    )
    return lines.select(
        "doc_id", "text_hash", "line_no", unhex(md5(normalized)).alias("line_hash")
    )


def _split_by_id_range_desc(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches of equal-width id ranges, highest first. Null ids go in the last batch."""
    min_id, max_id = (
        bound or 0 for bound in lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    for i in range(batches - 1, 0, -1):
        is_above = (
            col("doc_id") > min_id + (max_id - min_id) * i // batches
        ).eqNullSafe(True)
        yield lines.filter(is_above)
        lines = lines.filter(~is_above)
    yield lines


def _drop_lines_by_number(docs: DataFrame, line_nos: Column) -> DataFrame:
    """Drop the lines listed in ``line_nos``. Text with nothing to drop is not split."""

    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    filtered_text = transform(array(split("text", "\n")), join_kept_lines)[0]
    n_newlines = octet_length(_text()) - octet_length(replace(_text(), lit("\n")))
    return docs.withColumns(
        {
            "text": when(line_nos.isNull(), _text()).otherwise(filtered_text),
            "n_lines": n_newlines.cast("bigint") + 1,
            "n_dropped": coalesce(array_size(line_nos), lit(0)).cast("bigint"),
        }
    )
