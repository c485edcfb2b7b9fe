"""How likely an ongoing contract is to be completed by the next run, learned from earlier runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import boosting
from tessera.operators.curation import DELAY_STATUS
from tessera.operators.model import DelayModel
from tessera.operators.partitioning import stored

#: Numbers that a run itself gives for a contract; days count from the day of the run.
FEATURES = ("progress_pct", "days_since_start", "days_to_expiry", "planned_days", "log_award", "infra_year")
#: The staged columns that they come from.
RUN_COLUMNS = ("status", "progress_pct", "start_date", "expiry_date", "award_amount_php", "infra_year", "category", "region")
#: Categories, and how many of the most frequent values of each the model tells apart.
LEVELS = {"category": 9, "region": 9}
MIN_OUTCOMES = 100


def run_features(staged: DataFrame, run_id: str, run_day: Column) -> DataFrame:
    """The features and the status of each contract that one run keeps."""
    return staged.select(
        F.lit(run_id).alias("run_id"), "contract_id", "status", "progress_pct", F.date_diff(run_day, "start_date").alias("days_since_start"),
        F.date_diff("expiry_date", run_day).alias("days_to_expiry"), F.date_diff("expiry_date", "start_date").alias("planned_days"),
        F.log1p(F.greatest("award_amount_php", F.lit(0.0))).alias("log_award"), "infra_year", *[F.coalesce(c, F.lit("")).alias(c) for c in LEVELS],
    )


def with_outcomes(runs: DataFrame, run_ids: list[str]) -> DataFrame:
    """The ongoing contracts of each run with ``completed``, what the next run says of them; null in the latest.

    Contracts that the next run does not keep have no outcome and are left out.
    """
    before = dict(zip(run_ids[1:], run_ids))
    previous = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("run_id")) if before else F.lit(None).cast("string")
    later = runs.select("contract_id", previous.alias("run_id"), F.equal_null("status", F.lit("Completed")).alias("completed"))
    ongoing = runs.where(F.col("status") == DELAY_STATUS).join(later.where("run_id IS NOT NULL"), ["contract_id", "run_id"], "left")
    return ongoing.where(F.col("completed").isNotNull() | (F.col("run_id") == run_ids[-1]))


def forecast(rows: DataFrame, folds: int = 5, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Add ``probability``, the estimated chance of ``completed``, by boosted trees.

    A contract with a known outcome is scored by trees that were grown without any of its rows.
    With fewer than 100 known outcomes, or only one kind, there is nothing to learn: all are null.
    """
    known = rows.where("completed IS NOT NULL")
    borders = [i / (boosting.BINS - 1) for i in range(1, boosting.BINS - 1)]
    stats = known.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("completed").alias("kinds"),
        *[F.percentile_approx(F.col(c).cast("double"), borders).alias(c) for c in FEATURES],
    ).first()
    keys = ("run_id", "contract_id", "completed")
    if stats["n"] < MIN_OUTCOMES or stats["kinds"] < 2:
        return rows.select(*keys, F.lit(None).cast("double").alias("probability"))
    levels = {
        c: [r[c] for r in known.groupBy(c).count().orderBy(F.desc("count"), c).limit(most).collect()] for c, most in LEVELS.items()
    }
    encoder = DelayModel({c: np.unique(stats[c] or []) for c in FEATURES}, levels, [])
    fold = F.pmod(F.xxhash64(F.lit(seed), "contract_id"), F.lit(folds)).cast("int")
    # In a fixed order, sums and with them the trees are the same in each run.
    table = stored(rows.select(*keys, encoder.binned().alias("bins"), F.col("completed").cast("int").alias("label"), fold.alias("fold")).orderBy("contract_id", "run_id"))
    fits = boosting.train(table.where("label IS NOT NULL"), [boosting.Fit(0.05, 3, f, rounds, unordered=len(levels)) for f in (*range(folds), None)])

    @F.arrow_udf("double")
    def chance(bins: pa.Array, own: pa.Array) -> pa.Array:
        rows, fit_of = boosting.table_of(bins, np.uint8), own.to_numpy()
        odds = np.zeros(len(rows))
        for i in np.unique(fit_of):
            odds[fit_of == i] = boosting.scores(fits[i].trees, rows[fit_of == i])
        return pa.array(1 / (1 + np.exp(-odds)))

    own_fit = F.when(F.col("completed").isNull(), folds).otherwise(F.col("fold"))
    return table.select(*keys, F.round(chance("bins", own_fit), 6).alias("probability"))
