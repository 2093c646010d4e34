"""Overwrite Parquet tables and CSV exports, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidsift.sources.folders import check_safe_to_overwrite

# Standard CSV quoting. With Spark's defaults for the last two options, the reader would drop NUL
# characters and turn carriage returns inside quotes into line feeds.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV export. Strings round-trip, except that empty ones are read back as null."""
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(
        path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by ``write_csv``."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
