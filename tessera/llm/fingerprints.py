"""Order MinHash: fingerprints of texts that follow edit distance, not only shared words.

A text's k-mers (stretches of k words) are numbered by occurrence, so that a repeated one
counts each time, and hashed. The ones with the smallest hashes are selected, put back in
text order, and each is hashed together with the next as a tuple. Two texts share a tuple if
they have both k-mers in the same order with nothing selected in between, so moved passages
count as differences too. Everything is an expression over columns; no rows are made or moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SELECTED = 48
#: Mean length of a word from which characters are taken instead, and how many make a k-mer.
LONG_WORD, CHARACTERS = 32, 8
#: A k-mer's code has its hash in the high bits and its place in the text in the low ones.
PLACE_BITS = 31
_PLACE = (1 << PLACE_BITS) - 1
_HALF = 1 << (63 - PLACE_BITS)
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hash(code: Column) -> Column:
    return F.shiftright(code, PLACE_BITS)


def _numbered(codes: Column) -> Column:
    """Codes in which the n-th occurrence of a k-mer has n times the height of its hash.

    So a later occurrence never comes before the first, and a limit on first occurrences
    also holds for the others.
    """

    def renumber(codes: Column, starts: Column) -> Column:
        def one_kmer(start: Column, n: Column) -> Column:
            own = F.slice(codes, start + 1, F.coalesce(F.get(starts, n + 1), F.size(codes)) - start)
            return F.transform(
                own,
                lambda c, nth: F.shiftleft(F.least((_hash(c) + _HALF) * (nth + 1), F.lit(2 * _HALF - 1)) - _HALF, PLACE_BITS)
                .bitwiseOR(c.bitwiseAND(F.lit(_PLACE))),
            )

        return F.flatten(F.transform(starts, one_kmer))

    def number(codes: Column) -> Column:
        starts = F.transform(codes, lambda c, i: F.when((i == 0) | (_hash(c) != _hash(F.get(codes, i - 1))), i))
        return _let(F.array_compact(starts), lambda s: F.when(F.size(s) == F.size(codes), codes).otherwise(renumber(codes, s)))

    return _let(F.sort_array(codes), number)


def order_min_hash(text: Column, k: int = 2, selected: int = SELECTED) -> Column:
    """The signature of a whole text: the sorted, distinct 32-bit hashes of its tuples.

    Words are what stands between white space. Where they are longer than 32 characters on
    average, as in a script without spaces, k-mers are stretches of eight characters. Null counts
    as an empty text, which has one k-mer, the empty one; the last k-mers of a text are shorter.
    """
    text = F.coalesce(text, F.lit(""))

    def kmers(units: Column, k: int) -> Column:
        return F.transform(
            units, lambda u, i: F.xxhash64(u, *[F.get(units, i + j) for j in range(1, k)]).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long"))
        )

    def words_or_characters(words: Column) -> Column:
        unbroken = F.char_length(text) > LONG_WORD * F.size(words)
        return F.when(unbroken, _let(F.split(text, ""), lambda c: kmers(c, CHARACTERS))).otherwise(kmers(words, k))

    def least(codes: Column) -> Column:
        """Numbered codes, the smallest ``selected`` among them: of low ones only, if these suffice."""
        room = 2 * selected
        limit = F.when(F.size(codes) > 2 * room, F.lit(_LOWEST) + F.floor(F.lit(_HIGHEST) / F.size(codes)) * (2 * room)).otherwise(F.lit(_HIGHEST))
        return _let(
            limit,
            lambda top: _let(
                F.filter(_numbered(F.filter(codes, lambda c: c <= top)), lambda c: c <= top),
                lambda low: F.when((F.size(low) >= selected) | (top == _HIGHEST), low).otherwise(_numbered(codes)),
            ),
        )

    def low_half(value: Column) -> Column:
        return value.bitwiseAND(F.lit(0xFFFFFFFF))

    def tuples(placed: Column) -> Column:
        return F.transform(placed, lambda p, i: low_half(F.xxhash64(low_half(p), low_half(F.get(placed, i + 1)))))

    codes = _let(F.split(text, r"[\x20\x09-\x0D]+"), words_or_characters)
    chosen = F.slice(F.sort_array(_let(codes, least)), 1, selected)
    in_order = F.sort_array(F.transform(chosen, lambda c: F.shiftleft(c.bitwiseAND(F.lit(_PLACE)), 32).bitwiseOR(low_half(_hash(c)))))
    return F.sort_array(F.array_distinct(_let(in_order, tuples)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the tuples of two signatures that both have: 0 to 1."""
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other))


def as_text(signature: Column) -> Column:
    """A signature as one string of hexadecimal digits, eight for each tuple."""
    return F.array_join(F.transform(signature, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")
