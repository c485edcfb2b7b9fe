"""Named queries over stored documents: statistics cubes and region population."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import analytics as an
from tessera.operators import population as pop
from tessera.operators.layers import new_folder
from tessera.operators.partitioning import spread
from tessera.plans.contracts import aliases, curation, materialize, regions
from tessera.plans.frames import one_call, shared_plan
from tessera.plans.model import model_metrics
from tessera.sources import cubes
from tessera.sources.contracts import read_table

REGION_DIMENSION = "Region"
GEO_DIMENSION = "Geolocation"


def pxweb_decoded(spark: SparkSession, tables_dir: str) -> cubes.Decoded:
    def build():
        decoded = cubes.pxweb_to_rows(spread(read_table(spark, tables_dir, "pxweb_docs")), materialize)
        return replace(decoded, cells=materialize(decoded.cells))

    return shared_plan(spark, tables_dir, "pxweb", build)


@one_call
def pxweb_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cells of every accepted PX-Web document."""
    return pxweb_decoded(spark, tables_dir).cells.select("doc_id", "cell", "dimension", "code", "label", "value")


@one_call
def pxweb_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PX-Web documents rejected whole, with the reason."""
    return pxweb_decoded(spark, tables_dir).rejected


@one_call
def cube_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells each PX-Web response holds against the cells its query selects."""
    return cubes.cube_completeness(read_table(spark, tables_dir, "pxweb_docs"))


@one_call
def build_region_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per document and gazetteer region, matched by region code."""
    return pxweb_population(spark, tables_dir).population


def pxweb_population(spark: SparkSession, tables_dir: str) -> pop.PopulationResult:
    def build():
        decoded = pxweb_decoded(spark, tables_dir)
        result = pop.region_population(decoded.cells, decoded.dimensions, regions(spark, tables_dir), REGION_DIMENSION, match_on="code")
        return pop.PopulationResult(materialize(result.population), result.errors)

    return shared_plan(spark, tables_dir, "pxweb_population", build)


@one_call
def population_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of each accepted PX-Web cube against the gazetteer regions."""
    return pop.population_coverage(pxweb_decoded(spark, tables_dir).cells, regions(spark, tables_dir), REGION_DIMENSION)


def jsonstat_decoded(spark: SparkSession, tables_dir: str) -> cubes.Decoded:
    def build():
        decoded = cubes.jsonstat_to_rows(spread(read_table(spark, tables_dir, "jsonstat_docs")))
        return replace(decoded, cells=materialize(decoded.cells))

    return shared_plan(spark, tables_dir, "jsonstat", build)


@one_call
def jsonstat_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every accepted JSON-stat document, one row per dimension."""
    return jsonstat_decoded(spark, tables_dir).cells.select("doc_id", "cell", "dimension", "code", "label", "value")


@one_call
def jsonstat_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-stat documents rejected whole, with the reason."""
    return jsonstat_decoded(spark, tables_dir).rejected


def jsonstat_population(spark: SparkSession, tables_dir: str) -> pop.PopulationResult:
    decoded = jsonstat_decoded(spark, tables_dir)
    return pop.region_population(
        decoded.cells, decoded.dimensions, regions(spark, tables_dir), GEO_DIMENSION, match_on="label", aliases=aliases(spark, tables_dir)
    )


@one_call
def jsonstat_region_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per JSON-stat document and region, matched by label."""
    return jsonstat_population(spark, tables_dir).population


@one_call
def population_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable population documents that can't give one population per region, with the reason."""
    found = {"pxweb": pxweb_population(spark, tables_dir).errors, "jsonstat": jsonstat_population(spark, tables_dir).errors}
    parts = [errors.select(F.lit(source).alias("source"), "doc_id", "reason") for source, errors in found.items()]
    return parts[0].unionByName(parts[1])


@one_call
def chosen_population(spark: SparkSession, tables_dir: str, doc_id: int | None = None) -> DataFrame:
    """Region population of one PX-Web document: the given one, else the latest fetched one with rows."""
    population = pxweb_population(spark, tables_dir).population
    if doc_id is None:
        docs = read_table(spark, tables_dir, "pxweb_docs").select("doc_id", "fetched_at")
        latest = (
            population.select("doc_id").distinct().join(docs, "doc_id")
            .orderBy(F.desc("fetched_at"), F.desc("doc_id")).limit(1).select("doc_id")
        )
        return population.join(latest, "doc_id", "left_semi")
    return population.where(F.col("doc_id") == F.lit(doc_id))


@one_call
def per_capita(spark: SparkSession, tables_dir: str, doc_id: int | None = None) -> DataFrame:
    """Contracts, ongoing and delayed per 100,000 people per region."""
    return an.per_capita(curation(spark, tables_dir).contracts, chosen_population(spark, tables_dir, doc_id))


@one_call
def region_extremes(spark: SparkSession, tables_dir: str, doc_id: int | None = None) -> DataFrame:
    """Highest and lowest delay rate and delayed-per-100k, regions without contracts apart."""
    # One row per region with population: bounded by the gazetteer, persisted for the three passes.
    return an.region_extremes(per_capita(spark, tables_dir, doc_id).persist(StorageLevel.MEMORY_AND_DISK))


@one_call
def analyze_delays(spark: SparkSession, tables_dir: str, doc_id: int | None = None) -> DataFrame:
    """The figures of the delay analysis, one metric a row.

    Regional delay rates, per-capita rates, region extremes and the delay model's held-out
    metrics (none with too few rows to train it) are written as tables of one new folder.
    """
    contracts = curation(spark, tables_dir).contracts
    root = new_folder(spark, "delay_analysis")
    rates = an.per_capita(contracts, chosen_population(spark, tables_dir, doc_id))
    rates.write.parquet(f"{root}/per_capita")
    an.region_extremes(spark.read.parquet(f"{root}/per_capita")).write.parquet(f"{root}/region_extremes")
    an.delay_rate_by_region(contracts).write.parquet(f"{root}/delay_rate_by_region")
    model_metrics(spark, tables_dir).write.parquet(f"{root}/model_metrics")
    names = {
        "ongoing": "ongoing", "delayed": "delayed", "delay_rate_pct": "delay_rate_pct",
        "median_cost_delayed": "median_cost_delayed", "median_cost_on_time": "median_cost_not_delayed",
        "cost_ratio": "median_cost_ratio",
    }
    figures = [F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value")) for column, name in names.items()]
    return an.delay_summary(contracts).select(F.explode(F.array(*figures)).alias("m")).select("m.*")
