"""Which firms bid for the same contracts, and which of them wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalise


def with_bids(contracts: DataFrame) -> DataFrame:
    """``contract_id`` and ``bids``: each bidder's name once, in order, and whether it won.

    Names are compared in upper case with single spaces. Contracts without a named bidder are left out.
    """
    names = F.transform(F.from_json("bidders_json", "array<struct<name: string>>"), lambda b: normalise(b["name"]))
    winners = F.concat(F.lit(", "), F.coalesce(normalise("winner_names_raw"), F.lit("")), F.lit(", "))

    def bid(name: Column) -> Column:
        return F.struct(name.alias("bidder"), F.contains(F.col("winners"), F.concat(F.lit(", "), name, F.lit(", "))).alias("won"))

    named = contracts.select("contract_id", winners.alias("winners"), F.array_distinct(F.filter(names, lambda n: n != "")).alias("names"))
    return named.where(F.size("names") > 0).select("contract_id", F.transform(F.array_sort("names"), bid).alias("bids"))


def rival_pairs(with_bids: DataFrame, bids: DataFrame) -> DataFrame:
    """Each two firms that competed: for how many contracts, who won, and how often against chance.

    ``bids`` holds the same bids, one per row. Two firms that won a contract together did not
    compete for it. ``lift`` is 1 for firms that meet as often as if they bid independently.
    """
    firsts = with_bids.select(F.posexplode("bids").alias("place", "a"), "bids")
    met = firsts.select("a", F.explode(F.slice("bids", F.col("place") + 2, F.size("bids"))).alias("b")).where(~(F.col("a.won") & F.col("b.won")))
    pairs = met.groupBy(F.col("a.bidder").alias("firm_a"), F.col("b.bidder").alias("firm_b")).agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if("a.won").alias("won_by_a"), F.count_if("b.won").alias("won_by_b")
    )
    n = with_bids.count()
    totals = bids.groupBy("bidder").agg(F.count(F.lit(1)).cast("double").alias("total"))
    for firm in ("firm_a", "firm_b"):
        pairs = pairs.join(totals.select(F.col("bidder").alias(firm), F.col("total").alias(f"{firm}_bids")), firm)
    lift = F.col("contracts") * F.lit(n) / (F.col("firm_a_bids") * F.col("firm_b_bids"))
    return pairs.select("firm_a", "firm_b", "contracts", "won_by_a", "won_by_b", lift.alias("lift"))
