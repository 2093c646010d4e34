"""Parse records and fields from CSV text stored in a column.

``from_csv`` parses only one record and cannot distinguish an extra empty field from a missing
one, so records and fields are extracted with regexes. Possessive quantifiers keep matching
linear in time and avoid stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and statistics tools.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: Column) -> Column:
    """Split file contents into records, keeping the header and skipping the BOM and empty lines."""
    return regexp_extract_all(text, lit(_RECORD))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field, so an inch mark does not.
    """
    return line.rlike(rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z')


def can_close_quotes(line: Column) -> Column:
    """Return whether the line would close a quoted field opened on an earlier line."""
    return ~line.rlike(rf"\A{_QUOTED_CONTENT}\z")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, replacing ``NULL_VALUES`` with null."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return transform(
        transform(raw_fields, _unquote),
        lambda field: when(~field.isin(*NULL_VALUES), field),
    )


def parse_integer(field: Column) -> Column:
    """Cast the field to bigint; return null if it is not a plain decimal integer or overflows."""
    return when(field.rlike(r"\A-?[0-9]+\z"), field.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    length = F.length(field)
    unescaped = replace(substring(field, 2, length - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    return when(is_quoted, unescaped).otherwise(field)
