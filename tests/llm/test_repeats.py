"""Repeated windows against a plain search, on small alphabets that repeat a lot."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import repeats, substrings, suffixes


def plain(texts: dict[int, list], length: int) -> dict[int, list[bool]]:
    """For each document, which units a window covers that starts earlier too."""
    seen, gone = set(), {}
    for doc_id in sorted(texts):
        units = texts[doc_id]
        gone[doc_id] = [False] * len(units)
        for at in range(len(units) - length + 1):
            window = tuple(units[at : at + length])
            if window in seen:
                gone[doc_id][at : at + length] = [True] * length
            seen.add(window)
    return gone


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["ab", "c", "déf", "ghi", "　x"]
    passage = " ".join(rng.choices(words, k=60))
    made = {i: " ".join(rng.choices(words, k=rng.choice([0, 5, 30, 90]))) for i in range(60)}
    for i in range(0, 60, 3):
        made[i] += ("\n" if i % 2 else "  ") + passage[rng.randrange(40) :]
    made |= {60: None, 61: "", 62: "a " * 400, 63: made[3], 64: "x" * 350}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, start string").repartition(5)


def test_byte_strings(docs, texts):
    gone = plain({i: list((t or "").encode()) for i, t in texts.items()}, 100)
    got = suffixes.remove_repeated_bytes(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        data, own = (texts[row.row.doc_id] or "").encode(), gone[row.row.doc_id]
        kept = bytes(b for b, g in zip(data, own) if not g)
        spans = sum(g and not before for before, g in zip([False, *own], own))
        assert (bytes(row.cut.kept), row.cut.n_bytes, row.cut.n_removed, row.cut.n_spans) == (kept, len(data), sum(own), spans)


def test_passages(docs, texts):
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    gone = plain(split, 20)
    for row in substrings.remove_repeated_passages(docs).collect():
        own = gone[row.row.doc_id]
        assert row.cut.text.encode().split() == [w for w, g in zip(split[row.row.doc_id], own) if not g]
        assert (row.cut.n_words, row.cut.n_removed) == (len(own), sum(own))
        assert row.row.start == "extra"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_repeated_bytes(empty).count() == substrings.remove_repeated_passages(empty).count() == 0


def test_texts_that_share_an_id_are_cut_apart(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(1, passage), (2, other), (2, f"new {passage}"), (3, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.row.doc_id, r.cut.text, r.cut.n_removed) for r in substrings.remove_repeated_passages(docs).collect())
    assert got == sorted([(1, passage, 0), (2, other, 0), (2, "new ", 60), (3, "", 60)])
    kept = sorted((r.row.doc_id, bytes(r.cut.kept).decode()) for r in suffixes.remove_repeated_bytes(docs).collect())
    assert kept == sorted([(1, passage), (2, other), (2, "new "), (3, "")])


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_batches_do_not_change_what_repeats(size):
    """However sorted runs are cut into batches, copies are the same and no differing run is settled."""
    rng = random.Random(size)
    rows = sorted((rng.randrange(12), rng.randrange(3), d, 0, 1) for d in range(60))
    batches = [
        pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[at : at + size])], schema=repeats.RUNS) for at in range(0, len(rows), size)
    ]
    found = [r for b in repeats.settle_runs(batches) for r in b.to_pylist()]
    copies = {b[2] for a, b in zip(rows, rows[1:]) if a[:2] == b[:2]}
    firsts = {r[2] for r in rows} - copies
    several = {r[2] for r in rows if r[2] in firsts and len({o[1] for o in rows if o[0] == r[0]}) > 1}
    unsure = {r["doc_id"] for r in found if not r["repeated"]}
    assert {r["doc_id"] for r in found if r["repeated"]} == copies
    assert several <= unsure <= firsts


def test_borders():
    edge = lambda part, kind, window, doc: {"part": part, "kind": kind, "window": window, "doc_id": doc, "start": 0}
    edges = [edge(0, "first", 1, 1), edge(0, "last", 5, 2), edge(2, "first", 5, 3), edge(2, "last", 5, 4), edge(3, "first", 6, 5), edge(3, "last", 6, 5)]
    assert repeats.across_borders(edges) == [(3, 0)]


def test_long_texts_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    units = suffixes.byte_units(bytes(random.Random(1).choices(b"ab", k=1000)))
    windows = np.concatenate([np.arange(s, s + w) for _, _, starts, many in repeats.runs_of(units, 100, 40) for s, w in zip(starts, many)])
    assert windows.tolist() == list(range(901))
