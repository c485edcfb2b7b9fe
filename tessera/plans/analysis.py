"""Named analysis queries over curated contracts. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import analytics as an
from tessera.operators import curation as cur
from tessera.plans.contracts import curation
from tessera.plans.frames import one_call


@one_call
def cost_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-bin histogram of log10 cost per delay cohort of On-Going contracts."""
    return an.cost_histogram(curation(spark, tables_dir).contracts)


@one_call
def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ongoing and delayed counts, delay rate, cohort cost medians and their ratio."""
    return an.delay_summary(curation(spark, tables_dir).contracts)


@one_call
def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten curated columns with most nulls."""
    return an.null_profile(curation(spark, tables_dir).contracts)


@one_call
def seeded_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) curated contracts, ordered by key."""
    return an.seeded_sample(curation(spark, tables_dir).contracts, n, seed).select("contract_id", "status_name", "project_cost")


@one_call
def contractor_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contractor id: contracts, joint ventures, award total and delayed contracts."""
    result = curation(spark, tables_dir)
    return an.contractor_portfolio(result.members, result.contracts)


@one_call
def approx_contractors_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct contractors per matched region."""
    return an.approx_contractors_by_region(curation(spark, tables_dir).members)


@one_call
def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate cost quartiles and 95th percentile per category."""
    return an.approx_cost_quantiles(curation(spark, tables_dir).contracts)


@one_call
def layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staging and curation layers as metric rows."""
    from tessera.operators.staging import staging_summary
    from tessera.plans.contracts import tagged

    result = curation(spark, tables_dir)
    staged = staging_summary(tagged(spark, tables_dir))
    e = result.enriched
    curated = e.agg(
        F.count_if(~F.col("_out_of_range")).alias("curated_rows"),
        F.count_if(F.col("_out_of_range")).alias("curation_quarantined"),
        F.sum(F.when(F.col("_out_of_range"), F.col("contractor_count")).otherwise(0)).cast("long").alias("members_dropped"),
        F.count_if(~F.col("_out_of_range") & F.col("region_matches_psgc")).alias("region_matched"),
        F.count_if(~F.col("_out_of_range") & ~F.col("region_matches_psgc")).alias("region_unmatched"),
        F.count_if(~F.col("_out_of_range") & F.col("is_delayed")).alias("delayed"),
    )
    def unpivot(one_row: DataFrame) -> DataFrame:
        cols = one_row.columns
        return one_row.select(
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in cols])).alias("s")
        ).select("s.metric", "s.value")

    return unpivot(staged).unionByName(unpivot(curated))


__all__ = ["cur"]
