"""Text normalisation as Spark ``Column`` expressions.

Spark's ``trim`` removes only the space character, so every function here uses an
explicit white-space class that also covers tabs, newlines and the Unicode spaces that
Python's ``str.strip`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: ASCII space and controls \t \n \v \f \r, the
# information separators 0x1C-0x1F, NEL, NBSP, and the Unicode space separators.
WHITE_SPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
#: The characters of ``WHITE_SPACE`` themselves.
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def col_of(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip(value: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(col_of(value).cast("string"), F.lit(_SPACES))


def clean_text(value: Column | str) -> Column:
    """Trim outer white space and turn blank text into null. Case and inner spacing are kept."""
    return F.nullif(strip(value), F.lit(""))


def normalise(value: Column | str) -> Column:
    """Upper-case, collapse white-space runs to one space and trim."""
    collapsed = F.regexp_replace(F.upper(col_of(value).cast("string")), rf"{WHITE_SPACE}+", " ")
    return strip(collapsed)


def join_codes(codes: Column, sep: str = "|") -> Column:
    """Join an array of codes; an empty or null array gives null."""
    return F.when(F.size(codes) > 0, F.array_join(codes, sep))


def sorted_codes(*conditions: tuple[str | Column, Column]) -> Column:
    """Evaluate ``(code, predicate)`` pairs into a sorted, de-duplicated code array.

    A null predicate does not fire. Codes sort by code point, which is the byte order of
    their UTF-8 text and therefore the order ``array_sort`` uses. Codes that are known
    beforehand are put in order here, so that no row has to sort them.
    """
    if not conditions:
        return F.array().cast("array<string>")
    if all(isinstance(code, str) for code, _ in conditions):
        known = F.array(*[F.when(pred, F.lit(code)) for code, pred in sorted(conditions, key=lambda c: c[0])])
        return F.array_except(known, F.array(F.lit(None).cast("string")))
    fired = F.array(*[F.when(pred, code if isinstance(code, Column) else F.lit(code)) for code, pred in conditions])
    return F.array_sort(F.array_distinct(F.array_compact(fired)))


def ordered_codes(*conditions: tuple[str, Column]) -> Column:
    """Like :func:`sorted_codes` but keeps the given rule order and does not sort."""
    fired = F.array(*[F.when(pred, F.lit(code)) for code, pred in conditions])
    return F.array_compact(fired)
