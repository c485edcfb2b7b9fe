"""The history of each contract over raw runs, extended run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A change of any of these opens a new version.
TRACKED = ("status", "progress_pct", "budget_php", "award_amount_php", "expiry_date")


def new_versions(versions: DataFrame | None, staged: DataFrame, run_id: str) -> DataFrame:
    """The versions that one more run opens: contract_id, version, valid_from_run and the tracked values.

    ``versions``: all versions that earlier runs opened, None before the first run. ``staged``: the
    contracts that the run keeps, each once. Equal values, nulls included, open nothing.
    """
    run = staged.select("contract_id", F.struct(*TRACKED).alias("_now"))
    if versions is None:
        changed = run.withColumn("_version", F.lit(0))
    else:
        last = versions.groupBy("contract_id").agg(F.max_by(F.struct("version", F.struct(*TRACKED).alias("was")), "version").alias("_last"))
        changed = run.join(last, "contract_id", "left").where(~F.col("_now").eqNullSafe(F.col("_last.was")))
        changed = changed.withColumn("_version", F.coalesce("_last.version", F.lit(0)))
    return changed.select("contract_id", (F.col("_version") + 1).cast("int").alias("version"), F.lit(run_id).alias("valid_from_run"), "_now.*")


def closed_versions(versions: DataFrame) -> DataFrame:
    """All versions with ``valid_to_run``, the run that opened the next one. A contract has at most one per run."""
    following = F.lead("valid_from_run").over(Window.partitionBy("contract_id").orderBy("version"))
    return versions.select("contract_id", "version", "valid_from_run", following.alias("valid_to_run"), *TRACKED)
