"""Find the parts of documents that repeat what some document said before.

The unit is a byte or a word; a window is a fixed number of consecutive units. A window
repeats if the same window starts earlier: in a document with a smaller id, or before it in
the same one. Windows are known by 64-bit Rabin-Karp hashes.

Moving every window through a shuffle would move each text a hundred times, so windows
travel in runs. Each window names the anchor inside it: of all shorter stretches of
``anchor`` units in the window, the one with the smallest hash. Equal windows name equal
anchors, wherever they stand. Neighbouring windows that share an anchor form one run. Then:

1. Runs are sorted by anchor hash, by the hash of the run's whole text, and by place, over
   partitions whose borders Spark samples; so the runs of one frequent anchor can spread
   over many partitions. A run whose text came before repeats as a whole. A run whose
   anchor is found nowhere else, or only in runs of the same text, is settled too.
2. What remains are runs that share an anchor with runs of other text. Only their windows
   are sorted one by one.

Where a group of equal keys crosses a partition border, step 1 leaves its runs to step 2,
and step 2 compares the last window of each partition with the first of the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written

#: Bytes to hash, and where each unit starts in them, with the end of the last one.
Units = tuple[np.ndarray, np.ndarray]

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Windows of a text worked on at once; their places fit in _PLACE.
BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)

RUNS = pa.schema([("anchor", pa.int64()), ("run", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("repeated", pa.bool_())])
WINDOWS = pa.schema([("window", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
PLACED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("window", pa.int64()), ("part", pa.int64()), ("kind", pa.string())])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class RollingHash:
    """Hashes of any stretches of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def blocks(units: Units, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut units so that every window lies in exactly one block: (number of the first unit, data, bounds)."""
    data, bounds = units
    for first in range(0, len(bounds) - length, BLOCK):
        own = bounds[first : first + BLOCK + length]
        yield first, data[own[0] : own[-1]], own - own[0]


def runs_of(units: Units, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of the windows of one text: anchor hash, run hash, start and number of windows."""
    for first, data, bounds in blocks(units, length):
        hashes = RollingHash(data)
        stretches = hashes.of(bounds[:-anchor], bounds[anchor:])
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        least = (stretches & ~_PLACE) | np.arange(len(stretches), dtype=np.uint64)
        width, span = length - anchor + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        places = (least & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        ends = np.r_[starts[1:], len(places)]
        yield stretches[places[starts]], hashes.of(bounds[starts], bounds[ends - 1 + length]), first + starts, ends - starts


def settle_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs, those that repeat as a whole and those whose windows must be compared.

    Between batches it remembers the last row, whether the runs of its anchor are known to
    differ (``open_group``), and else the first of them (``held``), as a later one may differ.
    """
    last, held, open_group = None, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, run, doc, start, windows = (c.to_numpy() for c in batch.columns)
        before = [np.r_[c[:1] if last is None else last[i], c[:-1]] for i, c in enumerate((anchor, run, doc, start))]
        new_anchor = anchor != before[0]
        new_run = new_anchor | (run != before[1])
        if last is None:
            new_run[0] = open_group = True  # what stands left of the partition is unknown
        repeated = ~new_run & ((doc != before[2]) | (start != before[3]))
        group = np.cumsum(new_anchor)
        several = np.bincount(group, weights=new_run) > 1
        several[0] |= open_group or bool(held and (new_run & (group == 0)).any())
        unsure = new_run & several[group]
        if held and several[0] and not new_anchor[0]:
            yield _found([held], False)
            held = None
        if group[-1] > 0:
            held, open_group = None, False
        at = np.flatnonzero(new_run & (group == group[-1]))
        if several[-1]:
            open_group = True
        elif len(at):
            held = (doc[at[0]], start[at[0]], windows[at[0]])
        for rows, whole in ((repeated, True), (unsure, False)):
            if rows.any():
                yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(start[rows]), pa.array(windows[rows]), pa.array(np.full(rows.sum(), whole))], schema=FOUND)
        last = [c[-1] for c in (anchor, run, doc, start)]
    if held:
        yield _found([held], False)


def _found(rows: list[tuple], repeated: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"doc_id": int(d), "start": int(s), "windows": int(w), "repeated": repeated} for d, s, w in rows], FOUND)


def settle_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted windows, those equal to the one before; also the first and last of the partition."""
    part, last = TaskContext.get().partitionId(), None

    def rows(doc, start, window, kind):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(window), pa.array(np.full(len(doc), part)), pa.array([kind] * len(doc), pa.string())], schema=PLACED)

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        window, doc, start = columns
        if last is None:
            yield rows(doc[:1], start[:1], window[:1], "first")
            last = [c[0] for c in columns]
        before = [np.r_[v, c[:-1]] for v, c in zip(last, columns)]
        same = (window == before[0]) & ((doc != before[1]) | (start != before[2]))
        yield rows(doc[same], start[same], window[same], "repeated")
        last = [c[-1] for c in columns]
    if last is not None:
        yield rows(np.array([last[1]]), np.array([last[2]]), np.array([last[0]]), "last")


def across_borders(edges: list) -> list[tuple[int, int]]:
    """First windows of partitions that equal the last window before them. ``edges``: two rows per partition."""
    found, last = [], None
    for row in sorted(edges, key=lambda r: (r["part"], r["kind"])):  # "first" sorts before "last"
        if row["kind"] == "first" and last and row["window"] == last["window"] and (row["doc_id"], row["start"]) != (last["doc_id"], last["start"]):
            found.append((row["doc_id"], row["start"]))
        last = row
    return found


def _text() -> Column:
    return F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")


def _base(text: Column) -> Column:
    """Where the places of a text begin: a checksum in the high bits, as different texts may share a doc_id."""
    return F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << 31)), 32)


def find_repeats(docs: DataFrame, units: Callable[[bytes], Units], length: int, anchor: int) -> DataFrame:
    """Runs of windows of ``docs`` (doc_id, text) that start earlier too: doc_id, base, start (unit), windows.

    Rows that repeat a document's id and text count as one document. Different texts under one id
    are documents of their own, told apart by ``base``. A null text is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("text")).withColumn("base", _base(F.col("text")))
    placed = (F.shiftleft(F.shiftright("start", 32), 32).alias("base"), F.col("start").bitwiseAND(F.lit((1 << 32) - 1)).alias("start"))

    def make_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [
                    (anchors, runs, np.full(len(starts), doc_id), base + starts, windows)
                    for doc_id, text, base in zip(part["doc_id"].to_pylist(), part["text"], part["base"].to_pylist())
                    for anchors, runs, starts, windows in runs_of(units(text.as_py()), length, anchor)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64, copy=False)) for c in zip(*found)], schema=RUNS)

    def make_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, base, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["base"].to_pylist(), batch["runs"]):
                runs = runs.values
                starts, windows = (runs.field(n).to_numpy() for n in ("start", "windows"))
                wanted = np.unique(np.repeat(starts - np.r_[0, np.cumsum(windows)[:-1]], windows) + np.arange(windows.sum()))
                for first, data, bounds in blocks(units(text.as_py()), length):
                    own = wanted[(wanted >= first) & (wanted < first + len(bounds) - length)] - first
                    if len(own):
                        hashes = RollingHash(data).of(bounds[own], bounds[own + length])
                        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.full(len(own), doc_id)), pa.array(own + first + base)], schema=WINDOWS)

    runs = texts.mapInArrow(make_runs, "anchor long, run long, doc_id long, start long, windows long")
    place = ["anchor", "run", "doc_id", "start"]
    found = written(
        runs.repartitionByRange(*place).sortWithinPartitions(*place)
        .mapInArrow(settle_runs, "doc_id long, start long, windows long, repeated boolean"),
        "repeated-runs",
    )
    unsure = found.where("not repeated").select("doc_id", *placed, "windows")
    unsure = unsure.groupBy("doc_id", "base").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    windows = texts.join(unsure, ["doc_id", "base"]).select("doc_id", "text", "base", "runs").mapInArrow(make_windows, "window long, doc_id long, start long")
    place = ["window", "doc_id", "start"]
    settled = written(
        windows.repartitionByRange(*place).sortWithinPartitions(*place)
        .mapInArrow(settle_windows, "doc_id long, start long, window long, part long, kind string"),
        "repeated-windows",
    )
    edges = settled.where("kind <> 'repeated'").collect()  # two rows per partition
    borders = docs.sparkSession.createDataFrame(across_borders(edges), "doc_id long, start long")
    single = settled.where("kind = 'repeated'").select("doc_id", "start").unionByName(borders)
    whole = found.where("repeated").select("doc_id", "start", "windows")
    return whole.unionByName(single.withColumn("windows", F.lit(1).cast("long"))).select("doc_id", *placed, "windows")


def repeated_units(starts: np.ndarray, windows: np.ndarray, length: int, n_units: int) -> np.ndarray:
    """True for each unit that a repeated window covers."""
    change = np.zeros(n_units + 1, np.int64)
    np.add.at(change, np.minimum(starts, n_units), 1)
    np.add.at(change, np.minimum(starts + windows - 1 + length, n_units), -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, repeats: DataFrame, cut: Callable[[str, np.ndarray, np.ndarray], tuple], schema: str) -> DataFrame:
    """Apply ``cut`` (text, starts, windows of its repeated runs) to every row of ``docs``.

    Returns the columns of ``docs`` in a struct ``row``, and in a struct ``cut`` the fields of ``schema``.
    """
    own = ["doc_id", "base"]
    by_doc = repeats.groupBy(*own).agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _base(_text()).alias("base")).join(by_doc, own, "left")

    @F.arrow_udf(schema)
    def cut_all(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        out = [
            cut(text.as_py() or "", s.values.to_numpy() if s.is_valid else none, w.values.to_numpy() if w.is_valid else none)
            for text, s, w in zip(texts, starts, windows)
        ]
        names = [field.split()[0] for field in schema.split(", ")]
        types = [{"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}[field.split()[1]] for field in schema.split(", ")]
        return pa.array([dict(zip(names, o)) for o in out], pa.struct(list(zip(names, types))))

    return rows.select("row", cut_all("row.text", "starts", "windows").alias("cut"))
