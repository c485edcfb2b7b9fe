"""Deal documents into shards of equal bytes, tokens and rows by vector bin packing.

Groups of equal texts are the unit. A group's size is a vector (bytes, tokens, rows); each
group goes to the shard where the dot product of that vector with the shard's remaining
capacity is highest, largest groups first. Small groups are first gathered by hash into a
fixed number of bundles, so the packing itself sees a bounded number of vectors. Only a group
that is larger than a shard's share is split over shards, by document. Large groups that fit
are cut into pieces as well, but just to number their rows in parallel: all go to one shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import n_words, written

BUNDLES = 8192
#: Parts of a shard's share. A group larger than one part is numbered in pieces of about that size.
PARTS = 256
#: What is balanced, and how much each counts. Bytes come first: shards are equal by them.
SIZES = {"bytes": 50.0, "tokens": 1.0, "rows": 1.0}


def choose_shards(vectors: np.ndarray, shards: int, weights: tuple[float, ...] = (1.0, 1.0, 1.0)) -> np.ndarray:
    """The shard of each vector (one row each, one column per size), largest vector first.

    Sizes count as shares of their total. A vector goes where its dot product with the
    remaining capacities, each size by its weight, is highest; on a tie, to the lowest shard.
    """
    totals = vectors.sum(axis=0)
    share = vectors / np.where(totals > 0, totals, 1)
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    chosen = np.zeros(len(vectors), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(left @ (share[i] * weights))
        left[chosen[i]] -= share[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard (from 0) and
    slot (gapless from 0 in each shard). A null text counts as an empty one. Rows that
    repeat an id each get a slot. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"), n_words(text).alias("tokens"),
            F.lit(1).cast("long").alias("rows"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-sizes",
    )
    sums = [F.sum(s).alias(s) for s in SIZES]
    totals = rows.agg(*sums).first()
    fill = F.greatest(*[F.col(s) * (shards * PARTS) / F.lit(max(1, totals[s] or 1)) for s in SIZES])
    # At most len(SIZES) * shards * PARTS groups can be this large.
    large = rows.groupBy("group").agg(*sums).withColumn("pieces", F.ceil(fill)).where("pieces > 1").select("group", "pieces")
    bundled = rows.join(F.broadcast(large), "group", "left").withColumn(
        "bundle",
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(BUNDLES)))
        .otherwise(F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "pieces"))),
    )
    # What goes to one shard as a whole: all pieces of a group that fits in a shard's share, else each bundle.
    whole = F.when(F.col("pieces") <= PARTS, F.col("group")).otherwise(F.col("bundle")).alias("whole")
    places = bundled.groupBy("bundle", whole).agg(*sums).orderBy("bundle").toPandas()
    wholes = places.groupby("whole")[list(SIZES)].sum()
    chosen = choose_shards(wholes.to_numpy(dtype=float), shards, tuple(SIZES.values()))
    places["shard"] = chosen[wholes.index.searchsorted(places["whole"])]
    places["first_slot"] = places.groupby("shard")["rows"].cumsum() - places["rows"]
    table = spark.createDataFrame(
        [(int(b), int(s), int(f)) for b, s, f in zip(places["bundle"], places["shard"], places["first_slot"])],
        "bundle long, shard int, first_slot long",
    )
    inside = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32")
    return bundled.withColumn("inside", F.row_number().over(inside) - 1).join(F.broadcast(table), "bundle").select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", (F.col("first_slot") + F.col("inside")).alias("slot")
    )
