"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed shuffled order, repeated up to a limit.
A copy's virtual finish time is its source's cumulative words, its own included, divided by
the source's target. All queues are served in order of that time. As the targets add up to
the budget, the budget is spent at virtual time 1, where the merged queue is cut. A copy
that lies across the cut is taken if more than half of it comes before, so a source misses
its target by half a document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import n_words, with_total_before, written


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row per source.

    Sources ordered by code point, null last, take ``weights`` in turn and share the sum of
    all sizes by them. A target stops at ``repeats`` times its source's size; what is above
    is shared again among the others by weight. That is one common level L with target =
    min(repeats * size, L * weight), found by passing sources from the lowest ratio of
    limit to weight. The table has a row per source, so one task can hold it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy((F.col("_limit") / F.col("_weight")), F.col("source").asc_nulls_last())
    weighted = sources.withColumn("_limit", F.lit(float(repeats)) * F.col("source_size")).withColumn(
        "_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    )
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    levels = weighted.withColumn("_level", left / F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    open_level = F.max(F.when(F.col("_limit") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(Window.partitionBy())
    return levels.withColumn("_open", open_level).select(
        "source", "source_size",
        F.when(F.col("_open").isNull(), F.col("_limit")).otherwise(F.least("_limit", F.col("_open") * F.col("_weight"))).alias("target"),
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, before (words of the source
    queued earlier) and copies (0 to ``repeats``). A null text has size 0. Rows that repeat
    an id are documents of their own. Documents without words are taken once, as they cost
    nothing. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    sizes = written(
        docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"))
        .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
        "mix-sizes",
    )
    sources = sizes.groupBy("_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, repeats).withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    queued = with_total_before(sizes, "_key", ["doc_id", "_text"], "size").join(targets, "_key")
    # Copy number c (from 0) spans c * source_size + before, plus size; its middle must come before the target.
    middle_room = F.col("target") - F.col("before") - F.col("size") / 2
    copies = F.floor(middle_room / F.when(F.col("source_size") > 0, F.col("source_size"))) + 1
    return queued.select(
        "doc_id", "source", "size", "source_size", "target", "before",
        F.when(F.col("size") == 0, 1).otherwise(F.greatest(F.lit(0), F.least(F.lit(repeats), copies))).cast("int").alias("copies"),
        "_text",
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it is taken, sorted by virtual finish time.

    All columns of ``docs`` are kept as they are. See ``plan_mix`` for odd rows.
    """
    plan = plan_mix(docs, weights, repeats).where("copies > 0").groupBy("doc_id", "_text").agg(
        F.max("copies").alias("copies"), F.first("before").alias("before"), F.first("size").alias("size"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    served = (
        rows.join(plan, (F.col("_id") == F.col("doc_id")) & (F.col("_hash") == F.col("_text")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("before") + F.col("size")) / F.greatest("target", F.lit(1.0)))
    )
    return served.repartitionByRange("finish", "_id").sortWithinPartitions("finish", "_id").select("row.*")
