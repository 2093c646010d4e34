"""Parse raw CSV uploads from field offices into typed, numbered records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, posexplode, size, when
from pyspark.sql.types import LongType, StructField, StructType

from aidsift.functions import csv_text, label_sets
from aidsift.sources import schemas
from aidsift.sources.store import replace_table

RECORD_KEY = ("upload_id", "record_no")


def split_uploads(uploads: DataFrame, content_col: str) -> DataFrame:
    """Explode the CSV file in ``content_col`` into one row per ``record``, numbered from 1."""
    exploded = posexplode(csv_text.split_records(col(content_col))).alias(
        "record_no", "record"
    )
    return (
        uploads.select("upload_id", exploded)
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
    )


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse message records into typed columns."""
    return parse_records(records, schemas.MESSAGES_CSV)


def parse_categories(records: DataFrame) -> DataFrame:
    """Parse category records into typed columns and add an ``invalid_items`` count."""
    return count_invalid_items(parse_records(records, schemas.CATEGORIES_CSV))


def count_invalid_items(categories: DataFrame) -> DataFrame:
    """Add ``invalid_items``, the number of malformed items in each label string."""
    items = label_sets.items(col("categories"))
    invalid_count = array_size(
        F.filter(items, lambda item: ~label_sets.is_valid_item(item))
    )
    return categories.withColumn("invalid_items", invalid_count)


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Split each record into the string and integer columns of ``schema``.

    Records with extra fields or a malformed integer are kept so that later records stay aligned.
    They have ``ok`` set to false, null data columns, the error in ``problem`` and the raw text in
    ``record``.
    """
    typed_cols = {
        field.name: _cast_field(get("fields", i), field)
        for i, field in enumerate(schema)
    }
    error = when(size("fields") > len(schema), "surplus fields")
    for i, field in enumerate(schema):
        if field.dataType == LongType():
            is_malformed = (
                get("fields", i).isNotNull() & typed_cols[field.name].isNull()
            )
            error = error.when(is_malformed, f"{field.name} is no integer")
    is_valid = col("problem").isNull()
    return (
        records.withColumn("fields", csv_text.fields(col("record")))
        .withColumn("problem", error)
        .select(
            *RECORD_KEY,
            is_valid.alias("ok"),
            *(when(is_valid, value).alias(name) for name, value in typed_cols.items()),
            "problem",
            when(~is_valid, col("record")).alias("record"),
        )
    )


def quarantine(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write invalid records to ``path`` and return all records without the diagnostic columns."""
    replace_table(
        parsed_df.filter("NOT ok").select(*RECORD_KEY, "problem", "record"), path
    )
    return parsed_df.drop("problem", "record")


def _cast_field(value: Column, field: StructField) -> Column:
    return csv_text.parse_integer(value) if field.dataType == LongType() else value
