"""The vectors with the highest inner products, exactly, by a three-phase uniform threshold.

Every vector is cut into slices. For a query, each slice ranks all vectors by the part that it
adds to the score: one list per slice. The lists are never stored or moved:

1. Each task finds the leaders of every list among its own vectors and returns their best
   whole scores. Over all tasks, the k-th best of these is a cutoff that the result can't fall below.
2. A vector in the result has at least cutoff / slices in some list. With the cutoffs
   broadcast, each task picks those entries; the sum of a vector's parts rules most of them out.
3. What remains is scored in whole numbers, and the k best of all tasks are the result.

Phases 1 and 2 compare in single precision, with room for its rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.vectors import matrix

SLICES = 2
#: Queries searched in one pass over the vectors. They are broadcast, so their number is bounded.
QUERIES = 1 << 14
#: Queries compared at once with a batch of vectors, and vectors scored exactly at once.
TILE, PAIRS = 256, 1 << 16
_LOWEST = np.iinfo(np.int64).min
_FOUND = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def parts(queries: np.ndarray, x: np.ndarray, slices: int) -> np.ndarray:
    """What each slice adds to the score of each pair, in single precision: slice, query, vector."""
    cuts = np.linspace(0, x.shape[1], slices + 1).astype(int)
    return np.stack([queries[:, a:b].astype(np.float32) @ x[:, a:b].T.astype(np.float32) for a, b in zip(cuts, cuts[1:])])


def leading_scores(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, x: np.ndarray, k: int, slices: int) -> np.ndarray:
    """For each query the k best whole scores among the leaders of its lists; its own row is none of them."""
    n = min(k + 1, len(x))  # one more, as a query may lead its own lists
    leaders = np.argpartition(parts(queries, x, slices), len(x) - n, axis=2)[:, :, -n:]
    places = np.sort(np.concatenate(list(leaders), axis=1), axis=1)
    scores = np.einsum("qd,qnd->qn", queries, x[places])
    scores[rows[places] == own[:, None]] = _LOWEST
    scores[:, 1:][places[:, 1:] == places[:, :-1]] = _LOWEST
    return scores


def scores_above(queries: np.ndarray, own: np.ndarray, cutoff: np.ndarray, rows: np.ndarray, x: np.ndarray, slices: int) -> Iterator[tuple]:
    """Pairs that reach their query's cutoff: places of the queries, places of the vectors, exact scores."""
    added = parts(queries, x, slices)
    room = np.linalg.norm(queries.astype(float), axis=1) * np.linalg.norm(x.astype(float), axis=1).max() * 2.0**-18
    floor = (cutoff - room)[:, None]
    near = (added >= (cutoff / slices - room)[:, None]).any(axis=0) & (added.sum(axis=0) >= floor)
    query, vector = np.nonzero(near)
    for at in range(0, len(query), PAIRS):
        q, v = query[at : at + PAIRS], vector[at : at + PAIRS]
        score = np.einsum("nd,nd->n", queries[q], x[v])
        kept = (score >= cutoff[q]) & (own[q] != rows[v])
        yield q[kept], v[kept], score[kept]


def best_of_each(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of every query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, slices: int = SLICES) -> DataFrame:
    """For each row of ``vectors`` (vec_id, x) where ``is_query`` holds, the k other rows with the highest inner product.

    ``x`` holds whole numbers and has one length. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id. A query has fewer matches only if there are fewer other rows.
    Equal rows count once. Different vectors under one vec_id are rows of their own: each is
    matched with the other, and as queries each has its own list. Without queries the result is empty.
    """
    spark = vectors.sparkSession
    cores = spark.sparkContext.defaultParallelism
    distinct = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").distinct()
    table = written(distinct.repartition(cores).withColumn("row", F.monotonically_increasing_id()), "vectors")
    asked = table.where(is_query)
    passes = max(1, -(-asked.count() // QUERIES))
    asked = written(asked.repartition(passes).withColumn("pass", F.spark_partition_id()), "queries")

    def search(number: int) -> DataFrame:
        own = asked.where(F.col("pass") == number).orderBy("row").toArrow()
        shared = spark.sparkContext.broadcast((own["row"].to_numpy(), own["vec_id"].to_numpy(), matrix(own["x"])))

        def lead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_rows, _, queries = shared.value
            best = np.full((len(queries), k), _LOWEST)
            for batch in batches:
                for at in range(0, len(queries) if batch.num_rows else 0, TILE):
                    tile = slice(at, at + TILE)
                    found = leading_scores(queries[tile], query_rows[tile], batch["row"].to_numpy(), matrix(batch["x"]), k, slices)
                    best[tile] = np.sort(np.concatenate([best[tile], found], axis=1), axis=1)[:, -k:]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best))), pa.array(list(best), pa.list_(pa.int64()))], ["place", "scores"])

        gathered = table.mapInArrow(lead, "place long, scores array<long>").groupBy("place")
        cutoffs = gathered.agg(F.sort_array(F.flatten(F.collect_list("scores")), asc=False)[k - 1].alias("cutoff")).toArrow().sort_by("place")
        cutoff = spark.sparkContext.broadcast(cutoffs["cutoff"].to_numpy())

        def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_rows, query_ids, queries = shared.value
            for batch in batches:
                for at in range(0, len(queries) if batch.num_rows else 0, TILE):
                    tile, ids = slice(at, at + TILE), batch["vec_id"].to_numpy()
                    best = [np.zeros(0, np.int64)] * 3
                    for found in scores_above(queries[tile], query_rows[tile], cutoff.value[tile], batch["row"].to_numpy(), matrix(batch["x"]), slices):
                        best = [np.concatenate(pair) for pair in zip(best, found)]
                        kept = best_of_each(best[0], ids[best[1]], best[2], k)
                        best = [c[kept] for c in best]
                    q, v, score = best
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query_rows[at + q], query_ids[at + q], ids[v], score)], schema=_FOUND)

        found = table.mapInArrow(resolve, "query long, query_id long, vec_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        return written(found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "matches")

    return reduce(DataFrame.unionAll, [search(number) for number in range(passes)])
