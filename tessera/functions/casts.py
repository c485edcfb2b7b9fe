"""Parsers from raw source values to typed values, each with its flags.

Every parser returns plain ``Column`` expressions so a whole table is typed in one
projection that stays inside whole-stage codegen. Spark's own casts are too lenient
(``1d``, ``0x1p3`` and ``NaN`` parse as doubles; ``y`` parses as a boolean) and too strict
(``'2022.0'`` is not a bigint), so each parser guards its cast with an explicit pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import clean_text, col_of

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Word lists of the three-valued boolean parser.
TRUE_WORDS = ("true", "t", "1", "yes")
FALSE_WORDS = ("false", "f", "0", "no")

# ISO 8601 date or date-time with an offset: date, optional time with optional seconds and
# fraction, then 'Z' or a numeric offset.
OFFSET_ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
)
# The same without an offset, which Spark's own cast reads.
LOCAL_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?$"
# The alternate source format, MM/DD/YYYY hh:mm:ss AM/PM.
ALTERNATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ?([AaPp][Mm])$"
# The source's placeholder for an unknown date.
PLACEHOLDER_DAY = "1900-01-01"


def non_nan(value: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.when(~F.isnan(value), value)


@dataclass(frozen=True)
class Parsed:
    value: Column
    bad: Column


@dataclass(frozen=True)
class ParsedTime:
    value: Column
    bad: Column
    used_alternate: Column
    placeholder: Column


def _is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def number_text(value: Column | str) -> Column:
    """Cleaned amount text with thousands commas removed (the number parser's input)."""
    return F.regexp_replace(clean_text(value), ",", "")


def parse_number_text(text: Column) -> Parsed:
    """Parse prepared amount text: a plain finite decimal number, else null and ``bad``."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    finite = number.isNotNull() & (F.abs(number) != F.lit(float("inf")))
    return Parsed(F.when(finite, number), text.isNotNull() & ~finite)


def parse_number_value(number: Column) -> Parsed:
    """A numeric input taken as it is; NaN is absent and an infinity is ``bad``."""
    number = non_nan(number.cast("double"))
    finite = number.isNotNull() & (F.abs(number) != F.lit(float("inf")))
    return Parsed(F.when(finite, number), number.isNotNull() & ~finite)


def parse_number(value: Column | str, dtype: T.DataType = T.StringType()) -> Parsed:
    """Parse amount text after removing thousands commas.

    Blank text is absent (null, not bad). Present text that is not a plain finite decimal
    number -- ``N/A``, ``TBA``, ``nan`` -- gives null and ``bad``. Numeric input columns are
    taken as they are, NaN counting as absent.
    """
    if _is_numeric_type(dtype):
        return parse_number_value(col_of(value))
    return parse_number_text(number_text(value))


def integer_from(number: Parsed) -> Parsed:
    """Whole-number view of a parsed number: a fraction is null and ``bad``."""
    whole = number.value == F.rint(number.value)
    fractional = number.value.isNotNull() & ~whole
    return Parsed(F.when(whole, number.value.try_cast("long")), number.bad | fractional)


def parse_integer(value: Column | str, dtype: T.DataType = T.StringType()) -> Parsed:
    """Parse a whole number; ``2022.0`` is valid, ``2022.5`` is null and bad."""
    return integer_from(parse_number(value, dtype))


def _time_of_day_micros(h: Column, m: Column, s: Column, frac: Column) -> Column:
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("long"))
    return ((h.cast("long") * 60 + m) * 60 + s) * 1_000_000 + micros


def datetime_text(value: Column | str) -> Column:
    """Cleaned date-time text with fractions cut to six digits (the parser's input)."""
    return F.regexp_replace(clean_text(value), r"(\.[0-9]{6})[0-9]+", "$1")


def _parts(text: Column, pattern: str, groups: int) -> Column:
    # One regex pass: rewrite a matching text to its groups joined by '|', then split.
    joined = F.regexp_replace(text, pattern, "|".join(f"${i}" for i in range(1, groups + 1)))
    return F.when(text.rlike(pattern), F.split(joined, r"\|"))


def local_timestamp(text: Column) -> Column:
    """Timestamp of prepared ISO text without an offset, null for any other text."""
    return F.when(text.rlike(LOCAL_ISO_PATTERN), text.try_cast("timestamp_ntz"))


def offset_groups(text: Column) -> Column:
    """Groups of prepared ISO text with an offset (one regex pass), null for any other text."""
    return _parts(text, OFFSET_ISO_PATTERN, 8)


def alternate_groups(text: Column) -> Column:
    """Month-first AM/PM groups of prepared text (one regex pass), null when it does not match."""
    return _parts(text, ALTERNATE_PATTERN, 7)


def offset_timestamp(iso: Column) -> Column:
    """Timestamp from the groups of :func:`offset_groups`, offset converted to UTC.

    Built from calendar parts, so it does not depend on the session time zone.
    """

    def ip(i: int) -> Column:
        return F.element_at(iso, i)

    def num(c: Column) -> Column:
        return F.when(c == "", F.lit(0)).otherwise(c.cast("int"))

    iso_date = F.when(iso.isNotNull(), F.concat_ws("-", ip(1), ip(2), ip(3)).try_cast("date"))
    zone = ip(8)
    zone_digits = F.regexp_replace(zone, "[^0-9]", "")
    zone_minutes = F.when(zone == "Z", F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
        * (F.substring(zone_digits, 1, 2).cast("int") * 60 + F.when(F.length(zone_digits) > 2, F.substring(zone_digits, 3, 2).cast("int")).otherwise(0))
    )
    ih, im, isec = num(ip(4)), num(ip(5)), num(ip(6))
    iso_micros = _time_of_day_micros(ih, im, isec, ip(7)) - zone_minutes.cast("long") * 60_000_000
    return F.when(
        iso_date.isNotNull() & (ih < 24) & (im < 60) & (isec < 60),
        F.timestamp_add("MICROSECOND", iso_micros, iso_date.cast("timestamp_ntz")),
    )


def alternate_timestamp(alt: Column) -> Column:
    """Timestamp from the groups of :func:`alternate_groups`."""

    def ap(i: int) -> Column:
        return F.element_at(alt, i)

    alt_date = F.when(alt.isNotNull(), F.concat_ws("-", ap(3), ap(1), ap(2)).try_cast("date"))
    ah, am, asec = ap(4).cast("int"), ap(5).cast("int"), ap(6).cast("int")
    hour24 = F.when(ah == 12, 0).otherwise(ah) + F.when(F.upper(ap(7)) == "PM", 12).otherwise(0)
    return F.when(
        alt_date.isNotNull() & (ah >= 1) & (ah <= 12) & (am < 60) & (asec < 60),
        F.timestamp_add("MICROSECOND", _time_of_day_micros(hour24, am, asec, F.lit("")), alt_date.cast("timestamp_ntz")),
    )


def finish_datetime(iso_value: Column, alt_value: Column, present: Column) -> ParsedTime:
    """Value and flags from the two candidate timestamps (columns, referenced not rebuilt)."""
    parsed = F.coalesce(iso_value, alt_value)
    used_alternate = iso_value.isNull() & alt_value.isNotNull()
    placeholder = F.coalesce(F.to_date(parsed) == F.lit(PLACEHOLDER_DAY).cast("date"), F.lit(False))
    final = F.when(~placeholder, parsed)
    bad = present & parsed.isNull()
    return ParsedTime(final, bad, used_alternate, placeholder)


def parse_datetime(value: Column | str) -> ParsedTime:
    """Parse ISO 8601 or month-first AM/PM text into ``timestamp_ntz``.

    Fractions beyond six digits are cut. An ISO offset converts the time to UTC and is
    then dropped. The alternate format is tried only when ISO fails and sets
    ``used_alternate``. Any time on 1900-01-01 is null with ``placeholder``. For wide
    tables use :func:`parse_datetime_frame` (or the same steps in separate projections)
    so each text is parsed once.
    """
    text = datetime_text(value)
    iso = F.coalesce(local_timestamp(text), offset_timestamp(offset_groups(text)))
    return finish_datetime(iso, alternate_timestamp(alternate_groups(text)), text.isNotNull())


def parse_datetime_frame(df, text_column: str, prefix: str = "_dt") -> tuple:
    """Add the parse of ``text_column`` to ``df`` in three projections; returns ``(df, ParsedTime)``.

    Intermediate values are separate columns (not struct fields, which Catalyst would inline
    into every reference), so each regex runs once per value.
    """
    step1 = df.withColumn(f"{prefix}_text", datetime_text(text_column))
    step2 = step1.withColumns(
        {
            f"{prefix}_local": local_timestamp(F.col(f"{prefix}_text")),
            f"{prefix}_offset": offset_groups(F.col(f"{prefix}_text")),
            f"{prefix}_alt": alternate_groups(F.col(f"{prefix}_text")),
        }
    )
    step3 = step2.withColumns(
        {
            f"{prefix}_ti": F.coalesce(F.col(f"{prefix}_local"), offset_timestamp(F.col(f"{prefix}_offset"))),
            f"{prefix}_ta": alternate_timestamp(F.col(f"{prefix}_alt")),
        }
    )
    return step3, finish_datetime(F.col(f"{prefix}_ti"), F.col(f"{prefix}_ta"), F.col(f"{prefix}_text").isNotNull())


def parse_bool(value: Column | str) -> Parsed:
    """Three-valued parse by word lists; anything else is null and ``bad``."""
    text = F.lower(clean_text(col_of(value).cast("string")))
    result = F.when(text.isin(*TRUE_WORDS), F.lit(True)).when(text.isin(*FALSE_WORDS), F.lit(False))
    return Parsed(result, text.isNotNull() & result.isNull())


def python_float_text(value: Column | str) -> Column:
    """Format a double the way Python's ``repr`` does (``73325581.85``, ``1e+16``, ``1.5e-05``).

    Spark prints doubles in Java's notation (``7.332558185E7``). Inside Python's plain range
    (1e-4 <= |x| < 1e16) the digits are re-printed through a decimal; outside it the Java
    mantissa and exponent are rewritten. NaN gives null. Java 17 does not always print the
    shortest digits (for example ``4.9E-324`` for the smallest subnormal, where Python prints
    ``5e-324``); such values keep Java's digits.
    """
    x = col_of(value).cast("double")
    java = x.cast("string")
    plain = F.regexp_replace(F.rtrim(x.try_cast("decimal(38,20)").cast("string"), F.lit("0")), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).try_cast("int")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, "-").otherwise("+"),
        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), F.abs(exponent).cast("string"))).otherwise(F.abs(exponent).cast("string")),
    )
    in_plain = (F.abs(x) >= 1e-4) & (F.abs(x) < 1e16)
    return (
        F.when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7), java)  # Java and Python agree here
        .when(F.isnan(x), F.lit(None).cast("string"))
        .when(x == F.lit(float("inf")), "inf")
        .when(x == F.lit(float("-inf")), "-inf")
        .when(x == 0, F.when(F.startswith(java, F.lit("-")), "-0.0").otherwise("0.0"))
        .when(in_plain, plain)
        .otherwise(scientific)
    )


def iso_timestamp_text(value: Column | str) -> Column:
    """ISO text of a ``timestamp_ntz``: ``T`` separator, fraction only when non-zero."""
    ts = col_of(value)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac)))


def round_half_even(value: Column, places: int) -> Column:
    """Round like NumPy: scale, round half to even, unscale (``rint(x * 10^p) / 10^p``)."""
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
