"""Named queries of the delay model. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import model as md
from tessera.plans.contracts import curation, materialize
from tessera.plans.frames import one_call, shared_plan


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_plan(spark, tables_dir, "delay_features", lambda: md.delay_features(curation(spark, tables_dir).contracts))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_plan(
        spark, tables_dir, "delay_split",
        lambda: materialize(md.stratified_split(_features(spark, tables_dir))),
    )


def _trained(spark: SparkSession, tables_dir: str):
    return shared_plan(spark, tables_dir, "delay_model", lambda: md.train_delay_model(_split(spark, tables_dir)))


@one_call
def delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage-free model features of On-Going curated contracts."""
    return _features(spark, tables_dir)


@one_call
def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split per class."""
    return _split(spark, tables_dir).select("contract_id", "label", "split")


@one_call
def capped_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped category and region levels per contract."""
    enc = md.capped_one_hot(_split(spark, tables_dir))
    parts = [enc.select("contract_id", F.lit(f).alias("feature"), F.col(f"{f}_level").alias("level")) for f in md.CATEGORICAL_FEATURES]
    return parts[0].unionByName(parts[1])


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    trained = _trained(spark, tables_dir)
    if trained is None:
        return None
    return md.score_rows(trained.model, _split(spark, tables_dir))


@one_call
def delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the tuned model (empty when skipped), with the chosen parameters."""
    trained = _trained(spark, tables_dir)
    if trained is None:
        return spark.createDataFrame([], "contract_id string, label int, score double, cv_auc double, step_size double, max_depth int")
    scored = _scored(spark, tables_dir)
    return scored.select(
        "contract_id", "label", "score", F.lit(trained.cv_auc).alias("cv_auc"),
        F.lit(float(trained.params["stepSize"])).alias("step_size"), F.lit(int(trained.params["maxDepth"])).alias("max_depth"),
    )


@one_call
def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC, balanced accuracy, positive rate and AUC band."""
    scored = _scored(spark, tables_dir)
    if scored is None:
        return spark.createDataFrame([], "roc_auc double, balanced_accuracy double, positive_rate double, band string")
    return md.model_metrics(scored)


@one_call
def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC drop per shuffled input feature, ranked; the top three flagged."""
    trained = _trained(spark, tables_dir)
    if trained is None:
        return spark.createDataFrame([], "feature string, mean_drop double, std_drop double, rank int, top boolean")
    return md.permutation_importance(trained.model, _split(spark, tables_dir))
