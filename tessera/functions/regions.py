"""Match keys of place names, used to join free-text region labels to a gazetteer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of, normalise


def _numbered_region(name: Column) -> Column:
    """``REGION`` with the Roman numeral in the next word, and its ``-A`` or ``-B``; null without one."""
    words = F.split(name, " ")
    numerals = F.transform(words, lambda word, i: F.when(F.get(words, i - 1).rlike(r"\bREGION$"), F.regexp_extract(word, r"^([IVX]+(-[AB])?)\b", 1)))
    return F.concat(F.lit("REGION "), F.get(F.filter(numerals, lambda n: n != ""), F.lit(0)))


def region_keys(text: Column | str) -> Column:
    """The distinct keys that a name can be matched by; case and spacing don't change them.

    A name like ``Region IV-A (Eastmarch)`` has up to three kinds: its number, its text
    outside brackets, and each text in brackets.
    """
    name = normalise(col_of(text))
    # Cut at every opening bracket: all pieces but the first begin in brackets, if these are closed.
    pieces = F.split(name, r"\((?=[^)]*\))")
    inside = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece: F.substring_index(piece, ")", 1))
    outside = F.transform(pieces, lambda piece, i: F.when(i == 0, piece).otherwise(F.substr(piece, F.locate(")", piece) + 1)))
    keys = F.concat(F.array(_numbered_region(name)), F.transform(F.concat(F.array(F.array_join(outside, " ")), inside), normalise))
    return F.when(name.isNotNull(), F.array_distinct(F.filter(keys, lambda key: key != "")))
