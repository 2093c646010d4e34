"""General-purpose helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    crc32,
    date_from_unix_date,
    from_json,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    timestamp_micros,
    try_divide,
    unix_micros,
    xxhash64,
)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Return an array literal that keeps its type when empty and is cheap to build when large."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def make_constant_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a string key in ``mapping``, giving null if it is missing.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    Unlike a join, this works directly on array elements, with no explode and re-aggregation.
    """
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = constant_array(buckets, f"map<string,{value_type}>")
    return lambda key: get(hash_table, (crc32(key) % len(buckets)).cast("int"))[key]


def to_sql_string_literals(values: Iterable[str]) -> str:
    """Format values as sorted, comma-separated SQL literals, hex-encoded to avoid escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in sorted(values))


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and key columns.

    Unlike ``rand``, the result is stable across partitionings and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(86_400_000_000)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
