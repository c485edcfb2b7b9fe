"""Remove passages of words that some document had before, by Rabin-Karp hashes of word windows."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.repeats import Units, cut_repeats, find_repeats, repeated_units

WINDOW = 20
ANCHOR = 8
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_units(text: bytes) -> Units:
    """Words, each with one space after it."""
    words = text.split()
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    return data, np.cumsum([0, *(len(w) + 1 for w in words)])


def cut_words(text: str, starts: np.ndarray, windows: np.ndarray, length: int = WINDOW) -> tuple[str, int, int]:
    """The text without the words that repeated windows cover, its words before, and how many went.

    Each maximal run of removed words goes with the white space after it; all else stays as it is.
    """
    if not len(starts):
        return text, len(text.encode().split()), 0
    spans = [m.span() for m in _WORD.finditer(text)]
    gone = repeated_units(starts, windows, length, len(spans))
    change = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept, at = [], 0
    for first, after in zip(change[::2], change[1::2]):
        kept.append(text[at : spans[first][0]])
        at = spans[after][0] if after < len(spans) else len(text)
    return "".join([*kept, text[at:]]), len(spans), int(gone.sum())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every word of ``docs`` (doc_id, text) that lies in a 20-word window found earlier.

    Earlier means in a document with a smaller id, or before it in the same one; windows are
    judged on the input. Returns ``row`` (all columns of ``docs``) and ``cut``: text, n_words
    (before) and n_removed. Null and short texts lose nothing; a null text becomes empty.
    Rows that repeat a document's id and text count as one document and are cut alike. Different
    texts under one id are documents of their own.
    """
    return cut_repeats(docs, find_repeats(docs, word_units, WINDOW, ANCHOR), cut_words, "text string, n_words long, n_removed long")
