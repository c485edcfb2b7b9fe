"""Helpers for spreading rows over tasks, storing them, and adding up across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task gets at most when rows are dealt out, about a minute's typing.
TASK_ROWS = 50_000


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` out evenly, over at least as many partitions as the cluster has cores.

    A partition gets at most ``TASK_ROWS`` rows, so that tasks do not grow with the table.

    A scan can't split a row group, so a few large ones leave most of its partitions empty. The
    per-row typing, JSON and hashing work that follows would then run on a few cores only. It
    takes far longer than the shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(target, df.rdd.getNumPartitions(), -(-df.count() // TASK_ROWS)))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    This cuts the lineage of frames that many steps read, so their plans stay small and a lost
    executor costs a re-read. It also fixes what depends on partitions, such as their numbers.
    """
    from tessera.operators.layers import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_totals_before(df: DataFrame, groups: list[str], order: list[str], amounts: list[str]) -> DataFrame:
    """Add ``<amount>_before`` for each of ``amounts``: its sum over all earlier rows of the same group.

    Rows are ordered by ``order``, which must tell them apart. They are dealt out by ranges of
    group and order. A running sum inside each range and the totals of the ranges before it give
    the result, so no task holds a whole group. ``groups`` must not be null.
    """
    ranges = stored(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and group in it.
    totals = ranges.groupBy("_range", *groups).agg(*[F.sum(a).alias(f"_{a}_total") for a in amounts]).select(
        "_range", *groups, *[F.coalesce(F.sum(f"_{a}_total").over(earlier), F.lit(0)).alias(f"_{a}_ranges") for a in amounts]
    )
    sums = {f"{a}_before": F.coalesce(F.sum(a).over(inside), F.lit(0)) for a in amounts}
    joined = ranges.withColumns(sums).join(totals, ["_range", *groups])
    return joined.select(*df.columns, *[(F.col(f"{a}_before") + F.col(f"_{a}_ranges")).alias(f"{a}_before") for a in amounts])
