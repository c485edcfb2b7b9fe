"""Canonical JSON text of nested values and the comparison of copy columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import DECIMAL_PATTERN, non_nan, python_float_text
from tessera.functions.text import clean_text, col_of


#: A character that JSON does not allow as it is inside a string.
NEEDS_ESCAPE = r'["\\\x00-\x1f]'


def _escaped(value: Column) -> Column:
    """JSON string literal of a text value. Only texts that need escapes go through ``to_json``."""
    text = value.cast("string")
    wrapped = F.to_json(F.struct(text.alias("v")))
    escaped = wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))
    return F.when(text.rlike(NEEDS_ESCAPE), escaped).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def json_value(value: Column, dtype: T.DataType) -> Column:
    """JSON text of one value with sorted keys and ``', '`` / ``': '`` separators.

    Floats print as Python does, NaN as ``null``; non-ASCII characters are kept.
    """
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        parts = []
        for i, field in enumerate(fields):
            key = F.lit(('' if i == 0 else ', ') + '"' + field.name.replace('\\', '\\\\').replace('"', '\\"') + '": ')
            parts.extend([key, json_value(value[field.name], field.dataType)])
        body = F.concat(F.lit("{"), *parts, F.lit("}")) if parts else F.lit("{}")
        return F.when(value.isNull(), F.lit("null")).otherwise(body)
    if isinstance(dtype, T.ArrayType):
        items = F.transform(value, lambda e: json_value(e, dtype.elementType))
        return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = python_float_text(value)
        return F.coalesce(F.when(value.cast("double") == F.lit(float("inf")), "Infinity").when(value.cast("double") == F.lit(float("-inf")), "-Infinity"), text, F.lit("null"))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(F.when(value, "true").otherwise("false"), F.lit("null"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.coalesce(value.cast("string"), F.lit("null"))
    return F.coalesce(_escaped(value), F.lit("null"))


def nested_to_json(value: Column | str, dtype: T.DataType) -> tuple[Column, Column]:
    """Return ``(json, count)`` of a list or record column; a null value gives two nulls."""
    c = col_of(value)
    text = F.when(c.isNotNull(), json_value(c, dtype))
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        count = F.when(c.isNotNull(), F.size(c).cast("long"))
    else:
        count = F.lit(None).cast("long")
    return text, count


def value_text(value: Column | str, dtype: T.DataType) -> Column:
    """Text of a scalar as the source shows it: doubles in Python notation, NaN as null."""
    c = col_of(value)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return python_float_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "True").when(~c, "False")
    return c.cast("string")


def same_values(left: Column | str, right: Column | str, left_type: T.DataType, right_type: T.DataType) -> Column:
    """Two columns agree when both are blank, equal as trimmed text, or equal as numbers.

    Commas are not removed here. The result is never null.
    """
    floats = (T.FloatType, T.DoubleType)
    if isinstance(left_type, floats) and isinstance(right_type, floats):
        return non_nan(col_of(left).cast("double")).eqNullSafe(non_nan(col_of(right).cast("double")))
    lt = clean_text(value_text(left, left_type))
    rt = clean_text(value_text(right, right_type))
    ln = F.when(lt.rlike(DECIMAL_PATTERN), lt.try_cast("double"))
    rn = F.when(rt.rlike(DECIMAL_PATTERN), rt.try_cast("double"))
    return F.when(lt.eqNullSafe(rt), F.lit(True)).otherwise(F.coalesce(ln == rn, F.lit(False)))
