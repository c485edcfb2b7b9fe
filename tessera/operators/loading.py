"""Loading into the keyed target: load rules, hash-guarded upsert and the target diff.

The target is a versioned Parquet snapshot. An upsert is one full outer join of the batch
with the current snapshot on the key; the next snapshot is written to a new folder, so
the snapshot being read is never overwritten. Unchanged rows keep every old value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import is_sha256_hex
from tessera.functions.text import clean_text, join_codes, ordered_codes
from tessera.operators.joins import checked_broadcast

LOAD_COLUMNS = (
    "contract_id", "project_cost", "physical_accomplishment", "start_date", "infra_year", "is_delayed",
    "status_name", "record_hash",
)
TARGET_COLUMNS = LOAD_COLUMNS + ("pipeline_run_id", "loaded_at_utc")
# Load rule codes, in the order they are reported.
LOAD_CODES = (
    "Q_LOAD_MISSING_CONTRACT_ID",
    "Q_LOAD_DUPLICATE_CONTRACT_ID",
    "Q_LOAD_NEGATIVE_PROJECT_COST",
    "Q_LOAD_PROGRESS_OUT_OF_RANGE",
    "Q_LOAD_MISSING_STATUS",
    "Q_LOAD_BAD_RECORD_HASH",
)


def load_constraints(frame: DataFrame) -> DataFrame:
    """Add ``error_codes`` (rule order, unsorted, ``|``-joined) and ``loadable``.

    Repeated trimmed keys are found by a grouped count (partial aggregation per task) and
    joined back, broadcast only when the repeated-key set is measured small.
    """
    key = clean_text("contract_id")
    keyed = frame.withColumn("_key", key)
    repeated = (
        keyed.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_key", F.lit(True).alias("_dup"))
    )
    tagged = keyed.join(checked_broadcast(repeated), "_key", "left")
    progress = F.col("physical_accomplishment")
    codes = ordered_codes(
        (LOAD_CODES[0], F.col("_key").isNull()),
        (LOAD_CODES[1], F.coalesce(F.col("_dup"), F.lit(False))),
        (LOAD_CODES[2], F.col("project_cost") < 0),
        (LOAD_CODES[3], (progress < 0) | (progress > 100)),
        (LOAD_CODES[4], clean_text("status_name").isNull()),
        (LOAD_CODES[5], ~is_sha256_hex(F.col("record_hash"))),
    )
    return tagged.withColumn("error_codes", join_codes(codes)).withColumn("loadable", F.col("error_codes").isNull()).drop("_key", "_dup")


def hash_upsert(batch: DataFrame, target: DataFrame, pipeline_run_id: str, loaded_at: datetime, key: str = "contract_id") -> DataFrame:
    """The next target snapshot, with an ``outcome`` per key.

    ``inserted`` (batch only), ``updated`` (both, hashes distinct, null distinct from a
    value), ``unchanged`` (both, equal hashes) and ``kept`` (target only). Inserted and
    updated rows take the batch values with the new run id and load time; the others keep
    every old value. Nothing is deleted.
    """
    value_cols = [c for c in LOAD_COLUMNS if c != key]
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in value_cols], F.lit(True).alias("_in_batch"))
    t = target.select(
        key, *[F.col(c).alias(f"_t_{c}") for c in value_cols],
        F.col("pipeline_run_id").alias("_t_pipeline_run_id"), F.col("loaded_at_utc").alias("_t_loaded_at_utc"),
        F.lit(True).alias("_in_target"),
    )
    j = b.join(t, key, "full_outer")
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    same = F.col("_b_record_hash").eqNullSafe(F.col("_t_record_hash"))
    outcome = F.when(in_b & ~in_t, "inserted").when(in_b & in_t & ~same, "updated").when(in_b & in_t, "unchanged").otherwise("kept")
    j = j.withColumn("outcome", outcome)
    take_batch = F.col("outcome").isin("inserted", "updated")
    cols = [F.col(key)]
    for c in value_cols:
        cols.append(F.when(take_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    cols.append(F.when(take_batch, F.lit(pipeline_run_id)).otherwise(F.col("_t_pipeline_run_id")).alias("pipeline_run_id"))
    cols.append(F.when(take_batch, F.lit(loaded_at).cast("timestamp")).otherwise(F.col("_t_loaded_at_utc")).alias("loaded_at_utc"))
    cols.append("outcome")
    return j.select(*cols)


def upsert_counts(upserted: DataFrame) -> DataFrame:
    """Inserted, updated and unchanged counts of an upsert, one row."""
    return upserted.agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
    )


def target_diff(loadable: DataFrame, target: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Problem keys between loadable rows and the target.

    ``missing_in_target`` and ``hash_differs`` fail; ``extra_in_target`` warns and is
    reported only without a year/month scope on ``start_date``.
    """
    scoped = loadable
    if year is not None:
        scoped = scoped.where(F.year("start_date") == year)
        if month is not None:
            scoped = scoped.where(F.month("start_date") == month)
    a = scoped.select("contract_id", F.col("record_hash").alias("_a"), F.lit(True).alias("_in_a"))
    t = target.select("contract_id", F.col("record_hash").alias("_t"), F.lit(True).alias("_in_t"))
    j = a.join(t, "contract_id", "full_outer")
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    problem = (
        F.when(in_a & ~in_t, "missing_in_target")
        .when(in_a & in_t & ~F.col("_a").eqNullSafe(F.col("_t")), "hash_differs")
        .when(~in_a & in_t & F.lit(year is None), "extra_in_target")
    )
    out = j.select("contract_id", problem.alias("problem")).where(F.col("problem").isNotNull())
    return out.withColumn("severity", F.when(F.col("problem") == "extra_in_target", "WARN").otherwise("FAIL"))
