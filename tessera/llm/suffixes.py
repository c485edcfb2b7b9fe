"""Remove byte strings that occurred before, by a sorted table of suffixes.

Suffixes start at anchors chosen by content, several in each window, instead of at every
byte. Sampled splitters deal them out by their leading bytes, each partition sorts its own,
and equal neighbours, also across partition borders, tell which strings repeat; see
``tessera.llm.repeats``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.repeats import Units, cut_repeats, find_repeats, repeated_units

WINDOW = 100
ANCHOR = 40


def byte_units(text: bytes) -> Units:
    return np.frombuffer(text, np.uint8), np.arange(len(text) + 1)


def cut_bytes(text: str, starts: np.ndarray, windows: np.ndarray, length: int = WINDOW) -> tuple[bytes, int, int, int]:
    """The bytes that stay, how many there were, how many went, and in how many runs."""
    data = text.encode()
    gone = repeated_units(starts, windows, length, len(data))
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut every byte of ``docs`` (doc_id, text) that lies in a 100-byte string found earlier.

    Earlier means in a document with a smaller id, or before it in the same one; strings are
    judged on the input. Returns ``row`` (all columns of ``docs``) and ``cut``: kept (bytes,
    which need not be valid text), n_bytes, n_removed and n_spans. A null text counts as empty.
    Rows that repeat a document's id and text count as one document and are cut alike.
    Different texts under one id are documents of their own.
    """
    return cut_repeats(docs, find_repeats(docs, byte_units, WINDOW, ANCHOR), cut_bytes, "kept binary, n_bytes long, n_removed long, n_spans long")
