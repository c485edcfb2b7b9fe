"""Near-copies by SimHash fingerprints that differ in few bits.

Pairs within ``max_bits`` are found with a hierarchical index over fingerprints in the order
of their Gray rank. Cut into max_bits + 1 blocks, two such fingerprints agree in at least one
block. So for each block the fingerprints are rotated to begin with it and dealt out by it.
In a partition, sorted by Gray rank, fingerprints with a common beginning lie together and
are one node of a tree. Pairs of nodes are compared by that beginning alone; the differences
add up on the way down, and a pair above the limit is dropped with all that is below it.

Equal fingerprints are one entry. Each partition joins what it links into groups and returns
one link per entry, so a large group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import small_batches, written

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Node pairs compared at once.
PAIRS = 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of ``text``, A-Z lower-cased, repeats included.

    A bit is set if more than half of the shingles' XXH64 hashes have it. Fewer words than a
    shingle count as one shingle; without words the fingerprint is 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    first = np.r_[0, ends + 1][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PAIRS):
        ones += np.unpackbits(hashes[at : at + PAIRS].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit word in the reflected Gray code."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def near_pairs(prints: np.ndarray, block: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``prints`` that agree in the top ``block`` bits and differ in at most ``max_bits``.

    ``prints`` are distinct and sorted by Gray rank, which keeps common beginnings together.
    """
    depths = [*range(block, 64, 6), 64]
    nodes = []  # for each depth, where a new beginning starts, with the end
    for depth in depths:
        top = prints >> np.uint64(64 - depth)
        nodes.append(np.r_[np.flatnonzero(np.r_[True, top[1:] != top[:-1]]), len(prints)])
    children = [np.searchsorted(below, above) for above, below in zip(nodes, nodes[1:])]
    roots = np.flatnonzero(np.diff(nodes[0]) > 1)  # a single fingerprint has no partner
    stack = [(0, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if level == len(depths) - 1:
            yield a[a != b], b[a != b]
            continue
        below = children[level]
        many_a, many_b = below[a + 1] - below[a], below[b + 1] - below[b]
        if len(a) > 1 and (many_a * many_b).sum() > PAIRS:
            stack += [(level, a[: len(a) // 2], b[: len(a) // 2]), (level, a[len(a) // 2 :], b[len(a) // 2 :])]
            continue
        each = many_a * many_b
        pair = np.repeat(np.arange(len(a)), each)
        inside = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        a, b = below[a][pair] + inside // many_b[pair], below[b][pair] + inside % many_b[pair]
        down = np.uint64(64 - depths[level + 1])
        starts = nodes[level + 1]
        apart = np.bitwise_count((prints[starts[a]] ^ prints[starts[b]]) >> down)
        near = (a <= b) & (apart <= max_bits)
        stack.append((level + 1, a[near], b[near]))


def link_groups(ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each place the smallest id of its group, where ``pairs`` of places belong together."""
    label = np.arange(len(ids))
    for a, b in pairs:
        while (apart := label[a] != label[b]).any():
            one, other = label[a[apart]], label[b[apart]]
            np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
            while (label[label] != label).any():
                label = label[label]
    least = ids.copy()
    np.minimum.at(least, label, ids)
    return least[label]


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids of ``prints`` (print, id; both distinct) that connect all near pairs."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        side, codes, ids = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(3))
        for k in np.unique(side):
            own, own_ids = codes[side == k].view(np.uint64), ids[side == k]
            order = np.argsort(gray_rank(own))
            own, own_ids = own[order], own_ids[order]
            label = link_groups(own_ids, near_pairs(own, int(edges[k + 1] - edges[k]), max_bits))
            moved = label != own_ids
            yield pa.RecordBatch.from_arrays([pa.array(own_ids[moved]), pa.array(label[moved])], ["a", "b"])

    def turned(by: int) -> Column:
        """The print rotated left, so that it begins with the block at bit ``by``."""
        return F.shiftleft("print", by).bitwiseOR(F.shiftrightunsigned("print", 64 - by)) if by else F.col("print")

    sides = [F.struct(F.lit(k).alias("side"), turned(int(by)).alias("code")) for k, by in enumerate(edges[:-1])]
    rows = prints.select(F.explode(F.array(*sides)).alias("t"), "id").select("t.side", "t.code", "id")
    narrowest = int(np.diff(edges).min())
    return rows.repartition("side", F.shiftrightunsigned("code", 64 - narrowest)).mapInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    Alternates two steps until nothing changes: every id's larger neighbours, then its
    smaller ones, are tied to the smallest id around it. Trees flatten to stars in a number of
    rounds that grows with the logarithm of their size.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = written(small.where("a <> b").distinct(), "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = new


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text): doc_id, print, component_id.

    component_id is the smallest doc_id that links of at most ``max_bits`` bits lead to, itself
    included. A null text counts as empty; empty texts share fingerprint 0.
    """

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", shingle) for t in texts], np.uint64).view(np.int64))

    small_batches(docs.sparkSession)
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), print_of("text").alias("print")), "prints")
    prints = written(rows.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-prints")
    groups = prints.join(components(link_prints(prints, max_bits)), "id", "left")
    return rows.join(groups.select("print", F.coalesce("component", "id").alias("component_id")), "print").select("doc_id", "print", "component_id")
