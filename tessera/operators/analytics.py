"""Delay analytics over curated contracts: cohorts, medians, histograms, regional and per-capita rates.

All results are aggregates. Medians are exact, found by counting in range partitions; per-group minima and maxima for the histogram are a one-row-per-cohort
aggregate joined back with a broadcast of two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.casts import round_half_even
from tessera.operators.curation import DELAY_STATUS
from tessera.operators.partitioning import with_totals_before

HISTOGRAM_BINS = 40


def ongoing(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("status_name") == DELAY_STATUS)


def delay_rate_by_region(curated: DataFrame, min_contracts: int = 30) -> DataFrame:
    """Count and delay rate of On-Going rows per stored region label (null as ``Unknown``)."""
    grouped = ongoing(curated).groupBy(F.coalesce(F.col("region"), F.lit("Unknown")).alias("region")).agg(
        F.count(F.lit(1)).alias("contracts"), F.avg(F.col("is_delayed").cast("double")).alias("delay_rate")
    )
    return grouped.where(F.col("contracts") >= min_contracts)


def cost_histogram(curated: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per delay cohort, equal-width bins of log10(max(cost, 1)) over that cohort's own range."""
    values = ongoing(curated).where(F.col("project_cost").isNotNull()).select(
        "is_delayed", F.log10(F.greatest(F.col("project_cost"), F.lit(1.0))).alias("x")
    )
    ranges = values.groupBy("is_delayed").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = values.join(F.broadcast(ranges), "is_delayed").withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
        ),
    )
    counts = binned.groupBy("is_delayed", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("contracts"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return counts.select(
        "is_delayed",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("bin_high"),
        "contracts",
    )


def middle_values(values: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` for each ``group`` (not null), nulls left out: group, median.

    Counts of each distinct value are added up across range partitions, which shows where the
    middle lies; no task sorts a whole group.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_totals_before(counts, [group], [value], ["_n"])
    halves = counts.groupBy(group).agg(F.sum("_n").alias("_all"))  # one row per group
    lower, upper = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    first, after = F.col("_n_before"), F.col("_n_before") + F.col("_n")
    middle = placed.join(F.broadcast(halves), group).where((first <= upper) & (after > lower))
    # One or two values are left: the lower and the upper middle.
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def delay_summary(curated: DataFrame) -> DataFrame:
    """One row: ongoing and delayed counts, rate in percent, cohort cost medians and their ratio."""
    og = ongoing(curated)
    agg = og.agg(F.count(F.lit(1)).alias("ongoing"), F.count_if(F.col("is_delayed")).alias("delayed"))
    medians = middle_values(og.where("is_delayed is not null"), "is_delayed", "project_cost").agg(
        F.max(F.when(F.col("is_delayed"), F.col("median"))).alias("median_cost_delayed"),
        F.max(F.when(~F.col("is_delayed"), F.col("median"))).alias("median_cost_on_time"),
    )
    rate = F.when(F.col("ongoing") > 0, round_half_even(F.col("delayed") / F.col("ongoing") * F.lit(100.0), 2)).otherwise(F.lit(0.0))
    ratio = F.when(
        (F.col("median_cost_delayed") != 0) & (F.col("median_cost_on_time") != 0),
        round_half_even(F.col("median_cost_delayed") / F.col("median_cost_on_time"), 4),
    )
    return agg.join(medians).select(
        F.col("ongoing").cast("long"), F.col("delayed").cast("long"), rate.alias("delay_rate_pct"),
        F.col("median_cost_delayed").cast("double"), F.col("median_cost_on_time").cast("double"), ratio.alias("cost_ratio"),
    )


def null_profile(df: DataFrame, top: int = 10) -> DataFrame:
    """Null count per column in one aggregate pass, unpivoted; the ``top`` worst, zeros omitted."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("s"),
    )
    out = stacked.select(F.col("s.column_name").alias("column_name"), F.col("s.nulls").cast("long").alias("nulls"), F.col("__rows").cast("long").alias("rows"))
    return out.where(F.col("nulls") > 0).orderBy(F.desc("nulls"), F.asc("column_name")).limit(top)


def per_capita(curated: DataFrame, population: DataFrame) -> DataFrame:
    """Contracts, ongoing and delayed per 100,000 people for regions with population > 0.

    ``population``: ``psgc_code``, ``psgc_name``, ``population`` (one row per region).
    """
    counts = curated.where(F.col("region_psgc_code").isNotNull()).groupBy(F.col("region_psgc_code").alias("psgc_code")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("status_name") == DELAY_STATUS).alias("ongoing"),
        F.count_if(F.col("is_delayed")).alias("delayed"),
    )
    pop = population.where(F.col("population") > 0).select("psgc_code", "psgc_name", F.col("population").cast("long"))
    joined = pop.join(counts, "psgc_code", "left")
    out = joined.select(
        "psgc_code", "psgc_name", "population",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("contracts", "ongoing", "delayed")],
    )
    for c in ("contracts", "ongoing", "delayed"):
        out = out.withColumn(f"{c}_per_100k", round_half_even(F.col(c) / F.col("population") * F.lit(100000.0), 2))
    return out


def region_extremes(per_capita_rows: DataFrame) -> DataFrame:
    """Highest and lowest delay rate and delayed-per-100k; regions without contracts listed apart.

    Each extreme is a ``min_by`` over ``(value, name)`` (value negated for a maximum), so ties
    go to the smaller name and each measure set is one aggregate pass.
    """
    ranked = per_capita_rows.where(F.col("contracts") > 0)
    rate = F.col("delayed") / F.col("ongoing")
    with_rate = ranked.where(F.col("ongoing") > 0).withColumn("rate", rate)

    def extremes(df: DataFrame, value: str, prefix: str) -> DataFrame:
        v, name = F.col(value), F.col("psgc_name")
        agg = df.agg(
            F.min_by(name, F.struct(-v, name)).alias("max_name"), F.max(v).alias("max_value"),
            F.min_by(name, F.struct(v, name)).alias("min_name"), F.min(v).alias("min_value"),
        )
        return agg.select(
            F.explode(
                F.array(
                    F.struct(F.lit(f"{prefix}_max").alias("measure"), F.col("max_name").alias("psgc_name"), F.col("max_value").cast("double").alias("value")),
                    F.struct(F.lit(f"{prefix}_min").alias("measure"), F.col("min_name").alias("psgc_name"), F.col("min_value").cast("double").alias("value")),
                )
            ).alias("m")
        ).select("m.*")

    none = (
        per_capita_rows.where(F.col("contracts") == 0)
        .agg(F.array_join(F.array_sort(F.collect_list("psgc_name")), "|").alias("psgc_name"))
        .where(F.col("psgc_name") != "")
        .select(F.lit("no_contracts").alias("measure"), "psgc_name", F.lit(None).cast("double").alias("value"))
    )
    out = extremes(with_rate, "rate", "delay_rate").unionByName(extremes(ranked, "delayed_per_100k", "delayed_per_100k")).unionByName(none)
    return out.where(F.col("psgc_name").isNotNull())


def seeded_sample(curated: DataFrame, n: int = 1000, seed: int = 42, key: str = "contract_id") -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of the key, ordered by key.

    The hash gives every key a fixed pseudo-random rank, independent of partitioning;
    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a single merge of at
    most ``n`` rows per partition, so no full sort of the table happens.
    """
    ranked = curated.withColumn("_rank", F.xxhash64(F.lit(seed), F.col(key)))
    chosen = ranked.orderBy("_rank", key).limit(n).drop("_rank")
    return chosen.orderBy(key)


def contractor_portfolio(members: DataFrame, curated: DataFrame) -> DataFrame:
    """Per contractor id: contracts, joint ventures, award total, delayed ongoing contracts, usual name."""
    m = members.where(F.col("contractor_source_id").isNotNull()).select("contract_id", "contractor_source_id", "contractor_name")
    c = curated.select("contract_id", "is_joint_venture", "award_amount_php", "is_delayed", "status_name")
    pairs = m.select("contract_id", "contractor_source_id").distinct().join(c, "contract_id")
    stats = pairs.groupBy("contractor_source_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("is_joint_venture")).alias("joint_ventures"),
        F.sum("award_amount_php").alias("award_total"),
        F.count_if(F.col("is_delayed") & (F.col("status_name") == DELAY_STATUS)).alias("delayed"),
    )
    names = m.groupBy("contractor_source_id", "contractor_name").agg(F.count(F.lit(1)).alias("n"))
    usual = names.groupBy("contractor_source_id").agg(
        F.min_by("contractor_name", F.struct(-F.col("n"), F.col("contractor_name"))).alias("contractor_name")
    )
    return stats.join(usual, "contractor_source_id").select(
        "contractor_source_id", "contractor_name", F.col("contracts").cast("long"), F.col("joint_ventures").cast("long"),
        "award_total", F.col("delayed").cast("long"),
    )


def approx_contractors_by_region(members: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contractor ids per matched region."""
    m = members.where(F.col("region_psgc_code").isNotNull())
    return m.groupBy("region_psgc_code").agg(F.approx_count_distinct("contractor_source_id", rsd).cast("long").alias("distinct_contractors"))


def approx_cost_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 95th percentiles of project cost per category."""
    c = curated.where(F.col("project_cost").isNotNull()).withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown")))
    q = c.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("project_cost", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"),
    )
    return q.select("category", F.col("n").cast("long"), *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))])
