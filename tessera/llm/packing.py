"""Pack tokenised documents into fixed-length sequences by bulk-synchronous best fit.

Documents longer than a sequence are cut into pieces. Pieces and the gaps that sequences
still have are both kept sorted by size. Each step takes all pieces of one length, longest
first, and matches them in bulk with the smallest gaps that can hold them; where many
pieces want the same gaps, their ranks decide which piece goes where. Then the gaps shrink
and the next step begins. Since lengths are whole numbers up to the sequence length, the
state of a step is one count per length: the steps need no data of single documents, and
their outcome, a short list of rank ranges, is joined to the pieces in parallel.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import small_batches, with_total_before, written

#: Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: Marks that may end a word; after an ASCII letter or digit they are tokens of their own.
_MARKS = b".,;:!?*%&$#|"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordIds:
    """Ids of texts as little-endian bytes, for a tokenizer of lower-case words.

    Such a tokenizer never joins text across white space, nor a letter with a mark, and drops
    case. So ids are computed once for each distinct stem: a word without its closing marks.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``."""
        stems, marked = set(), []
        for word in words:
            stem = word.rstrip(_MARKS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                marks = word[len(stem) :]
                stems.update((stem, marks))
                marked.append((word, stem, marks))
            else:
                stems.add(word)
        new = list(stems - self.known.keys())
        for stem, found in zip(new, self.tokenizer.encode_batch_fast([s.decode() for s in new], add_special_tokens=False)):
            ids = found.ids
            self.known[stem] = struct.pack(f"<{len(ids)}I", *ids)
        for word, stem, marks in marked:
            self.known[word] = self.known[stem] + self.known[marks]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        data = [text.encode() for text in texts]
        # A special token's name, as in <|name|>, keeps its case.
        split = [(d if b"<|" in d else d.translate(_LOWER)).split() for d in data]
        self.learn(set().union(*split) - self.known.keys())
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python worker, which serves many tasks."""
    return WordIds(path)


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document's ids end with ``end_id``, so that an empty or null text still has one.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end_id.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        out.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), own))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    names.append("ids")
                    columns.append(pa.array([memoryview(o[5]).cast("I").tolist() for o in out], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    small_batches(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, from_rank, to_rank, sequence, per_sequence, offset).

    Pieces of ``length`` with ranks from ``from_rank`` up to, not including, ``to_rank``
    fill sequences from ``sequence`` on, ``per_sequence`` side by side in each from
    ``offset``. ``counts`` has the number of pieces of each length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    sizes: list[int] = []  # the keys of gaps, sorted
    matched, opened = [], 0

    def leave(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, many = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            each = free // length
            full = min(many, left // each)
            if full:
                matched.append((length, rank, rank + full * each, first, each, capacity - free))
                leave(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many:
                if left:  # the last few pieces share one more sequence
                    matched.append((length, rank, rank + left, first + full, left, capacity - free))
                    leave(free - left * length, first + full, 1)
                    full, left = full + 1, 0
                leave(free, first + full, many - full)
    return matched


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Sequence and offset of every piece of ``docs`` (doc_id, text).

    Returns the columns of ``tokenize_pieces`` with sequence_id and offset. Each row is
    packed, also rows that repeat an id. An empty table gives an empty result.
    """
    pieces = written(tokenize_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    matched = docs.sparkSession.createDataFrame(
        match_lengths(counts, capacity),
        "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    ranked = with_total_before(pieces.withColumn("one", F.lit(1)), "length", ["doc_id", "piece", "ids_crc32"], "one", cells=64)
    inside = F.col("before") - F.col("from_rank")
    return (
        ranked.join(F.broadcast(matched), "length").where("before >= from_rank and before < to_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(inside / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + F.pmod(inside, F.col("per_sequence")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences of a packing made with ``keep_ids``: sequence_id, ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
