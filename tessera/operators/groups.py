"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest id that each linked id can reach: id, group_id. ``links`` has columns a and b.

    Alternates two steps until nothing changes: every id's larger neighbours, then its smaller
    ones, are tied to the smallest id around it. Trees flatten to stars in a number of rounds
    that grows with the logarithm of their size. ``keep`` stores the links of a round, so that
    the next one does not compute them again. The smallest id of a group has no row.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = keep(small.where("a <> b").distinct())
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        links = new


def joint_venture_groups(members: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Contractors tied together by joint ventures, directly or through others.

    ``members``: contract_id, contractor_source_id. Returns, for each id: group_id (the smallest
    id of its group), group_size and partners (other ids that share a contract with it).
    Members without an id are left out; a contractor without partners is a group of one.
    """
    own = keep(members.select("contract_id", F.col("contractor_source_id").alias("id")).where("id is not null").distinct())
    # The members of one contract come from one text value, so their list is short.
    together = own.groupBy("contract_id").agg(F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    links = together.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    partners = (
        together.select(F.explode("ids").alias("id"), "ids").select("id", F.explode("ids").alias("other"))
        .where("id <> other").groupBy("id").agg(F.countDistinct("other").alias("partners"))
    )
    grouped = own.select("id").distinct().join(connected_groups(links, keep), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").join(partners, "id", "left").select(
        F.col("id").alias("contractor_source_id"), "group_id", "group_size", F.coalesce("partners", F.lit(0)).cast("long").alias("partners")
    )
