"""Batch and streaming readers for the Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidsift.sources import schemas

SCHEMAS = {
    "messages": schemas.MESSAGES,
    "message_categories": schemas.CATEGORIES,
    "csv_uploads": schemas.UPLOADS,
    "inbox": schemas.INBOX,
    "prediction_log": schemas.PREDICTION_LOG,
    "translation_pairs": schemas.TRANSLATION_PAIRS,
    "field_messages": schemas.FIELD_MESSAGES,
    "stop_words": schemas.STOP_WORDS,
    "lemmas": schemas.LEMMAS,
    "word_tags": schemas.WORD_TAGS,
}


@dataclass(frozen=True)
class Tables:
    """Input tables under ``folder``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files with its declared schema."""
        return read_parquet_stream(self.spark, self.path(name), SCHEMAS[name])

    @property
    def messages(self) -> DataFrame:
        """The messages table, one row per source record."""
        return self.read("messages")

    @property
    def categories(self) -> DataFrame:
        """The categories table, one packed label string per source record."""
        return self.read("message_categories")

    @property
    def uploads(self) -> DataFrame:
        """Raw CSV uploads from field offices, one pair of files per row."""
        return self.read("csv_uploads")

    @property
    def inbox(self) -> DataFrame:
        """Incoming unlabelled messages, including duplicate deliveries."""
        return self.read("inbox")

    @property
    def prediction_log(self) -> DataFrame:
        """Logged classifier predictions for stored messages."""
        return self.read("prediction_log")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a stream."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # Spark treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def read_validated_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet table, validate its schema and select the expected columns."""
    df = spark.read.parquet(path)
    schemas.check_schema(df.schema, expected_schema, path)
    return df.select(*expected_schema.names)
