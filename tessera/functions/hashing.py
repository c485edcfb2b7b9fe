"""Canonical row text and SHA-256 record hashes.

The canonical text of a value is what Python would print for it: empty for null or NaN,
ISO dates, ``T``-separated timestamps without a zero fraction, ``true``/``false``, plain
integers and ``repr`` of floats. Fields are joined by U+001F and hashed with ``sha2`` on
the JVM, so hashing a billion rows needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import iso_timestamp_text, python_float_text

FIELD_SEPARATOR = "\x1f"


def canonical_text(value: Column, dtype: T.DataType) -> Column:
    """Canonical text of one value; never null (null and NaN give empty text)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = python_float_text(value)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(value, "true").when(~value, "false")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(value, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = iso_timestamp_text(value)
    elif isinstance(dtype, T.DecimalType):
        text = value.cast("string")
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def record_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 hex of the canonical texts of ``columns`` in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [canonical_text(F.col(c), types[c]) for c in columns]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)


def is_sha256_hex(value: Column) -> Column:
    """Exactly 64 characters of 0-9 and a-f."""
    return F.coalesce(value.rlike("^[0-9a-f]{64}$"), F.lit(False))
