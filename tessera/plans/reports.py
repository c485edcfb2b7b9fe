"""Named report queries. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators import bidding, groups, periods, store
from tessera.operators import reports as rp
from tessera.operators import staging as st
from tessera.operators.forecast import RUN_COLUMNS, forecast, run_features, with_outcomes
from tessera.operators.layers import new_folder
from tessera.operators.model import grouped_auc
from tessera.operators.nearby import nearest_of_kind
from tessera.operators.partitioning import spread
from tessera.operators.search import build_index, search
from tessera.plans.contracts import AS_OF, curation, latest_run_id, materialize, raw_snapshot, staged_layer, staging
from tessera.plans.frames import one_call
from tessera.plans.pages import json_page_totals, page_records
from tessera.sources.bulletins import bulletin_lines, check_awards
from tessera.sources.contracts import SOURCE_COLUMNS, contract_scan, latest_run_scan, read_table
from tessera.streaming.pages import latest_records


@one_call
def spending_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending and delays by region, programme year and status, with all subtotals."""
    return rp.spending_report(curation(spark, tables_dir).contracts)


@one_call
def empty_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the share of empty values of each source column moved between the two latest runs."""
    return rp.empty_share_drift(contract_scan(raw_snapshot(spark, tables_dir)), SOURCE_COLUMNS)


@one_call
def joint_venture_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractors tied together by joint ventures of curated contracts."""
    return groups.joint_venture_groups(curation(spark, tables_dir).members, materialize)


@one_call
def audit_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawl of the portal is complete, and the pages to fetch again."""
    return rp.audit_crawls(read_table(spark, tables_dir, "api_pages"), page_records(spark, tables_dir), json_page_totals(spark, tables_dir))


@one_call
def staging_summary_metrics(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Row and code counts of one staging run, by default the latest; an absent run is an error."""
    run = latest_run_scan(raw_snapshot(spark, tables_dir), run_id or latest_run_id(spark, tables_dir))
    return rp.staging_metrics(st.tagged_run(spread(run)))


@one_call
def reconcile_portal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged contracts against the portal's latest records. Totals per status are written beside the result."""
    staged = staging(spark, tables_dir)
    portal = materialize(rp.portal_values(latest_records(read_table(spark, tables_dir, "api_pages"))))
    rp.totals_by_status(staged.contracts, portal).write.parquet(new_folder(spark, "portal_totals"))
    return rp.reconcile_portal(staged.contracts, staged.quarantine.select(clean_text("contractId").alias("contract_id")), portal)


@one_call
def nearest_same_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each contract located in the country, the nearest other one for the same type of work."""
    inside = F.col("latitude").between(*st.LATITUDE_RANGE) & F.col("longitude").between(*st.LONGITUDE_RANGE)
    located = staging(spark, tables_dir).contracts.where(inside & F.col("infra_type").isNotNull())
    places = located.select(F.col("contract_id").alias("id"), F.col("infra_type").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return nearest_of_kind(places, materialize).toDF("contract_id", "infra_type", "nearest_contract_id", "distance_km")


@one_call
def contractor_peak_load(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """How many contracts each contractor had running at its busiest, when, and their value."""
    staged = staging(spark, tables_dir)
    return periods.peak_load(staged.contracts, staged.members, as_of)


@one_call
def spending_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated spending by month and region, past and planned, from awards and contract periods."""
    return periods.monthly_spending(curation(spark, tables_dir).contracts)


@one_call
def bidding_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firms that bid for the same contracts, and who wins. All bids are written as a table beside the result."""
    contracts = materialize(bidding.with_bids(spread(staging(spark, tables_dir).contracts)))
    folder = new_folder(spark, "bids")
    contracts.select("contract_id", F.inline("bids")).write.parquet(folder)
    return bidding.rival_pairs(contracts, spark.read.parquet(folder))


@one_call
def search_contracts(spark: SparkSession, tables_dir: str, queries: list[str] | None = None, top: int = 20) -> DataFrame:
    """The contracts whose descriptions match each query best; by default one query for each place of the gazetteer.

    The word index is stored, so later searches of the same contracts do not read their descriptions.
    """
    staged = staged_layer(spark, tables_dir)

    def build(write) -> dict[str, DataFrame]:
        return build_index(spread(staged.table("contracts").select(F.col("contract_id").alias("id"), F.col("description").alias("text"))), write)

    index = store.stored_layer(spark, "word_index", staged.inputs, build)
    if queries is None:
        asked = read_table(spark, tables_dir, "psgc_gazetteer").select(clean_text("name").alias("query")).where("query IS NOT NULL")
    else:
        asked = spark.createDataFrame([(q,) for q in queries], "query string")
    return search(index.table("postings"), index.table("words"), asked, top).withColumnRenamed("id", "contract_id")


@one_call
def cross_check_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award amounts against the regional bulletins. Bulletins and lines left out are written beside the result."""
    lines = materialize(bulletin_lines(read_table(spark, tables_dir, "landed_files")))
    lines.where("problem IS NOT NULL").select("file_id", "line", "problem").write.parquet(new_folder(spark, "bulletin_problems"))
    return check_awards(lines, staging(spark, tables_dir).tagged)


@one_call
def forecast_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each ongoing contract of each run is to be completed by the next one.

    The ROC AUC over all contracts whose outcome is known is written beside the result.
    """
    raw = contract_scan(raw_snapshot(spark, tables_dir))
    run_ids = [r["run_id"] for r in raw.select("run_id").distinct().orderBy("run_id").collect()]  # one row per run
    runs = None
    for run_id in run_ids:
        tagged = materialize(st.tagged_run(spread(latest_run_scan(raw, run_id))).select("contract_id", "_errors", *RUN_COLUMNS))
        run = run_features(st.kept_rows(tagged), run_id, F.lit(st.run_time_of(run_id).date()))
        runs = run if runs is None else runs.union(run)
    scored = forecast(with_outcomes(runs, run_ids))
    known = scored.where("completed IS NOT NULL").select(F.lit(0).alias("all"), F.col("probability").alias("score"), F.col("completed").cast("int").alias("label"))
    grouped_auc(known, ["all"]).select("roc_auc").write.parquet(new_folder(spark, "forecast_quality"))
    return scored
