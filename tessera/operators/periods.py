"""Contracts as periods of days: how many of a firm's run at once, and what they cost each month.

Contracts are first counted by their dates. What is left for one firm or region is then bounded
by the calendar, however many contracts it has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.curation import DELAY_STATUS
from tessera.operators.partitioning import stored


def peak_load(contracts: DataFrame, members: DataFrame, as_of: date) -> DataFrame:
    """Per contractor id the most contracts running on one day, the first such day and their value.

    An ongoing contract runs until ``as_of``, any other until its completion, but no later than
    ``as_of``. Contracts without both dates, or with the end before the start, do not run.
    """
    today, done = F.lit(as_of), F.col("completion_date")
    end = F.when(F.col("status") == DELAY_STATUS, today).when(done > today, today).otherwise(done)
    running = contracts.select("contract_id", "award_amount_php", F.col("start_date").alias("start"), end.alias("end")).where("start <= end")
    firms = members.where("contractor_source_id IS NOT NULL").select("contract_id", "contractor_source_id").distinct()
    periods = stored(
        firms.join(running, "contract_id").groupBy("contractor_source_id", "start", "end")
        .agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_amount_php").alias("value"))
    )
    starts = periods.select("contractor_source_id", F.col("start").alias("day"), "contracts")
    ends = periods.select("contractor_source_id", F.date_add("end", 1).alias("day"), -F.col("contracts"))
    changes = starts.union(ends).groupBy("contractor_source_id", "day").agg(F.sum("contracts").alias("change"))
    level = F.sum("change").over(Window.partitionBy("contractor_source_id").orderBy("day"))
    levels = changes.select("contractor_source_id", level.alias("level"), (-F.unix_date("day")).alias("earliness"))
    peaks = levels.groupBy("contractor_source_id").agg(F.max(F.struct("level", "earliness")).alias("peak")).select(
        "contractor_source_id", F.col("peak.level").alias("peak_contracts"), F.date_from_unix_date(-F.col("peak.earliness")).alias("peak_date")
    )
    at_peak = F.col("peak_date").between(F.col("start"), F.col("end"))
    return periods.join(peaks, "contractor_source_id").groupBy("contractor_source_id", "peak_contracts", "peak_date").agg(
        F.sum(F.when(at_peak, F.col("value"))).alias("peak_value"),
        F.sum(F.when(F.col("end") == today, F.col("contracts")).otherwise(0)).alias("running_now"),
    )


def monthly_spending(curated: DataFrame) -> DataFrame:
    """Awards spread evenly over the days of their contracts, summed by month and region.

    A contract ends when it is completed or, without that date, when it expires.
    """
    dated = curated.select(
        "region_psgc_code", "award_amount_php", F.col("start_date").alias("start"), F.coalesce("completion_date", "expiry_date").alias("end")
    ).where("award_amount_php IS NOT NULL AND start <= end")
    periods = dated.groupBy("region_psgc_code", "start", "end").agg(F.count(F.lit(1)).alias("contracts"), F.sum("award_amount_php").alias("award"))
    months = F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))
    monthly = periods.withColumn("month", F.explode(months))
    days = F.date_diff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    share = F.col("award") * (days / (F.date_diff("end", "start") + 1))
    return monthly.groupBy("month", "region_psgc_code").agg(F.sum("contracts").alias("contracts"), F.sum(share).alias("spending"))
