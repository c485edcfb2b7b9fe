"""Reports for the people who watch the data: spending, empty columns, crawls and the portal's own records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import parse_number
from tessera.functions.text import clean_text

SPENDING_DIMENSIONS = ("region_psgc_code", "infra_year", "status_name")


def spending_report(curated: DataFrame, dimensions: tuple[str, ...] = SPENDING_DIMENSIONS) -> DataFrame:
    """Contracts, delays and amounts for every subset of ``dimensions``, the grand total included.

    ``grouped_by`` names the dimensions of a row, so a null value of a dimension differs from
    one that is summed over.
    """
    named = F.concat_ws("|", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    totals = curated.cube(*dimensions).agg(
        named.alias("grouped_by"),
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("is_delayed").alias("delayed"),
        F.sum("project_cost").alias("project_cost"),
        F.sum("award_amount_php").alias("award_amount"),
    )
    return totals.select("grouped_by", *dimensions, "contracts", "delayed", "project_cost", "award_amount")


def _is_empty(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return clean_text(field.name).isNull()
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.col(field.name).isNull() | F.isnan(field.name)
    return F.col(field.name).isNull()


def empty_share_drift(raw: DataFrame, columns: tuple[str, ...], limit: float = 5.0) -> DataFrame:
    """The share of empty values of each column in the two latest runs; WARN where it moved by over ``limit`` points.

    Null, NaN and blank text are empty, an empty list is not. With one run only the status is SKIP.
    """
    runs = [r["run_id"] for r in raw.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    latest, previous = [*runs, None, None][:2]
    shares = raw.where(F.col("run_id").isin(runs)).groupBy("run_id").agg(
        *[(F.count_if(_is_empty(raw.schema[c])) / F.count(F.lit(1)) * 100).alias(c) for c in columns]
    )
    both = shares.unpivot("run_id", list(columns), "column_name", "pct").groupBy("column_name").agg(
        F.max(F.when(F.col("run_id") == F.lit(previous), F.col("pct"))).alias("previous"),
        F.max(F.when(F.col("run_id") == F.lit(latest), F.col("pct"))).alias("latest"),
    )
    change = F.round(F.col("latest") - F.col("previous"), 4)
    return both.select(
        "column_name", F.round("previous", 4).alias("previous_pct"), F.round("latest", 4).alias("latest_pct"), change.alias("change_points"),
        F.when(change.isNull(), "SKIP").when(F.abs(change) > limit, "WARN").otherwise("PASS").alias("status"),
    )


def audit_crawls(pages: DataFrame, records: DataFrame, totals: DataFrame) -> DataFrame:
    """For each crawl what the portal reported, which pages must be fetched again, and how many contracts came.

    ``records`` and ``totals`` are those of the pages. A page is done when any fetch of it gave
    records or an empty list. A total is taken from the lowest page that reports it, there
    from the latest fetch.
    """
    found = records.groupBy("page_id").agg(F.max(F.col("page_kind").isin("records", "empty")).alias("done"))
    fetches = (
        pages.select("page_id", "run_id", F.col("page_no").cast("long").alias("page_no"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
        .join(found, "page_id", "left").join(totals.select("page_id", "reported_pages", "reported_records"), "page_id", "left")
    )
    order = F.struct("page_no", F.coalesce(-F.unix_micros("fetched_at"), F.lit(0)), -F.col("page_id"))

    def reported(total: str) -> Column:
        return F.min_by(total, F.when(F.col(total).isNotNull(), order)).alias(total)

    runs = fetches.groupBy("run_id").agg(
        reported("reported_pages"), reported("reported_records"), F.max("page_no").alias("greatest"),
        F.collect_set(F.when(F.col("done"), F.col("page_no"))).alias("done"),
    )
    contracts = records.join(pages.select("page_id", "run_id"), "page_id").groupBy("run_id").agg(
        F.countDistinct(clean_text("contract_id")).alias("contracts")
    )
    last = F.coalesce("reported_pages", "greatest")
    open_pages = F.when(last >= 1, F.array_except(F.sequence(F.lit(1).cast("long"), F.greatest(last, F.lit(1))), F.col("done")))
    out = runs.join(contracts, "run_id", "left").select(
        "run_id", "reported_pages", "reported_records", last.alias("last_page"),
        F.nullif(F.array_join(open_pages, "|"), F.lit("")).alias("pages_to_fetch"), F.coalesce("contracts", F.lit(0)).alias("contracts"),
    )
    return out.select(
        "run_id", "reported_pages", "reported_records", "last_page", "pages_to_fetch",
        F.col("pages_to_fetch").isNull().alias("complete"), "contracts",
    )


def staging_metrics(tagged: DataFrame) -> DataFrame:
    """Rows in, staged and quarantined, and rows per code, as metric rows.

    ``Q_`` codes count all rows that carry them, ``W_`` codes only staged ones. Codes that never
    fire have no row.
    """
    kept = F.size("_errors") == 0
    names = F.concat(
        F.array(F.lit("rows_in"), F.when(kept, "rows_staged").otherwise("rows_quarantined")), F.when(kept, F.col("_warnings")).otherwise(F.col("_errors"))
    )
    found = tagged.select(F.explode(names).alias("metric"), F.lit(1).alias("value"))
    always = tagged.sparkSession.createDataFrame([(m, 0) for m in ("rows_in", "rows_staged", "rows_quarantined")], "metric string, value int")
    return found.unionByName(always).groupBy("metric").agg(F.sum("value").alias("value"))


def _plain_text(json: Column) -> Column:
    """The text of a JSON value: strings without quotes, null for null and blank."""
    return clean_text(F.from_json(F.concat(F.lit('{"v":'), json, F.lit("}")), "v string")["v"])


def portal_values(records: DataFrame) -> DataFrame:
    """The portal's latest records (contract_id, status and budget as JSON text) with plain values."""
    return records.select(
        "contract_id", _plain_text(F.col("status")).alias("portal_status"), parse_number(_plain_text(F.col("budget"))).value.alias("portal_budget")
    )


def reconcile_portal(staged: DataFrame, quarantined: DataFrame, portal: DataFrame) -> DataFrame:
    """Where the contracts of a run and the portal's latest records differ.

    ``staged``: contract_id, status, budget_php of kept contracts. ``quarantined``: contract_id of the
    run's other rows. ``portal``: a result of ``portal_values``. Returns one row per id with
    outcome: portal_only, quarantined, staged_only, differs or same.
    """
    kept = staged.select("contract_id", F.col("status").alias("staged_status"), F.col("budget_php").alias("staged_budget"), F.lit("kept").alias("_run"))
    others = quarantined.where("contract_id is not null").select("contract_id").distinct().join(kept, "contract_id", "left_anti")
    run = kept.unionByName(others.withColumn("_run", F.lit("quarantined")), allowMissingColumns=True)
    ours, theirs = F.col("staged_budget"), F.col("portal_budget")
    close = (ours.isNull() & theirs.isNull()) | F.coalesce(F.abs(ours - theirs) <= 1e-6 * F.greatest(F.lit(1.0), F.abs(ours)), F.lit(False))
    outcome = (
        F.when(F.col("_run").isNull(), "portal_only").when(F.col("_run") == "quarantined", "quarantined").when(F.col("_listed").isNull(), "staged_only")
        .when(~F.col("staged_status").eqNullSafe(F.col("portal_status")) | ~close, "differs").otherwise("same")
    )
    return run.join(portal.withColumn("_listed", F.lit(True)), "contract_id", "full_outer").select(
        "contract_id", outcome.alias("outcome"), "staged_status", "portal_status", "staged_budget", "portal_budget"
    )


def totals_by_status(staged: DataFrame, portal: DataFrame) -> DataFrame:
    """Contracts and total budget per status of a run and of the portal: side, status, contracts, budget."""
    ours = staged.select(F.lit("staged").alias("side"), "status", F.col("budget_php").alias("budget"))
    theirs = portal.select(F.lit("portal").alias("side"), F.col("portal_status").alias("status"), F.col("portal_budget").alias("budget"))
    return ours.unionByName(theirs).groupBy("side", "status").agg(F.count(F.lit(1)).alias("contracts"), F.sum("budget").alias("budget"))
