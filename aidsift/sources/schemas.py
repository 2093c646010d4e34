"""Input schemas and schema validation."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES = _build_schema(
    msg_seq=_LONG, id=_LONG, message=_STRING, original=_STRING, genre=_STRING
)
CATEGORIES = _build_schema(cat_seq=_LONG, id=_LONG, categories=_STRING)
INBOX = _build_schema(
    inbox_id=_LONG,
    received_at=_TIMESTAMP,
    sent_at=_TIMESTAMP,
    genre=_STRING,
    message=_STRING,
)
PREDICTION_LOG = _build_schema(
    log_id=_LONG,
    logged_at=_TIMESTAMP,
    model=_STRING,
    id=_LONG,
    scores=ArrayType(_build_schema(label=_STRING, score=DoubleType())),
)

TRANSLATION_PAIRS = _build_schema(pair_id=_LONG, original=_STRING, translation=_STRING)
FIELD_MESSAGES = _build_schema(
    msg_seq=_LONG, message=_STRING, genre=_STRING, categories=_STRING
)

# Message store columns required for training, in addition to the label columns.
STORE = _build_schema(msg_seq=_LONG, label_sum=IntegerType(), cleaned_message=_STRING)

UPLOADS = _build_schema(upload_id=_LONG, messages_csv=_STRING, categories_csv=_STRING)
MESSAGES_CSV = _build_schema(id=_LONG, message=_STRING, original=_STRING, genre=_STRING)
CATEGORIES_CSV = _build_schema(id=_LONG, categories=_STRING)

STOP_WORDS = _build_schema(word=_STRING)
LEMMAS = _build_schema(word=_STRING, lemma=_STRING)
WORD_TAGS = _build_schema(word=_STRING, tag=_STRING)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise one error listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} must be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}.")
