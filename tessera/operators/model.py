"""Delay model: leakage-free features, a seeded stratified split, capped one-hot levels,
gradient-boosted trees tuned by cross-validation, exact held-out metrics and permutation
importance.

Every fit of the grid search trains in the same passes (see ``boosting``). The split, the AUC and
the shuffles of permutation importance need places in an order over all rows; running totals
across range partitions give them without a window over a whole class or score column.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import boosting
from tessera.operators.curation import DELAY_STATUS
from tessera.operators.partitioning import stored, with_totals_before

NUMERIC_FEATURES = ("log_cost", "log_abc", "award_to_abc_pct", "bidder_count", "contractor_count", "is_joint_venture", "infra_year")
CATEGORICAL_FEATURES = ("category", "region")
OTHER_LEVEL = "__other__"
MIN_MODEL_ROWS = 100


def _log1p_clipped(c):
    return F.when(c.isNotNull(), F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c)))


def delay_features(curated: DataFrame) -> DataFrame:
    """One row per On-Going contract; status, progress and dates (which leak the label) are left out."""
    og = curated.where(F.col("status_name") == DELAY_STATUS)
    return og.select(
        "contract_id",
        _log1p_clipped(F.col("project_cost")).alias("log_cost"),
        _log1p_clipped(F.col("abc_php")).alias("log_abc"),
        "award_to_abc_pct",
        "bidder_count",
        "contractor_count",
        F.col("is_joint_venture").cast("int").alias("is_joint_venture"),
        "infra_year",
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        F.col("is_delayed").cast("int").alias("label"),
    )


def stratified_split(features: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: per label, the round(n * share) rows of smallest seeded hash go to ``test``."""
    hashed = features.withColumns({"_h": F.xxhash64(F.lit(seed), F.col("contract_id")), "_row": F.lit(1)})
    placed = with_totals_before(hashed, ["label"], ["_h", "contract_id"], ["_row"])
    wanted = features.groupBy("label").agg(F.round(F.count(F.lit(1)) * test_share).alias("_test"))  # one row per class
    split = F.when(F.col("_row_before") < F.col("_test"), "test").otherwise("train")
    return placed.join(F.broadcast(wanted), "label").select(*features.columns, split.alias("split"))


def capped_levels(split_features: DataFrame, features=CATEGORICAL_FEATURES, keep: int = 9) -> DataFrame:
    """Per feature, the ``keep`` most frequent training values (ties by value): ``feature, value``."""
    train = split_features.where(F.col("split") == "train")
    counts = None
    for f in features:
        part = train.groupBy(F.col(f).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("feature", F.lit(f))
        counts = part if counts is None else counts.unionByName(part)
    # Distinct values per feature: a small table, ranked per feature.
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= keep).select("feature", "value")


def capped_one_hot(split_features: DataFrame, features=CATEGORICAL_FEATURES, keep: int = 9, levels: DataFrame | None = None) -> DataFrame:
    """Each categorical value replaced by its capped level: a kept value or ``__other__``.

    Levels are fitted on the training rows of ``split_features`` unless given.
    """
    levels = (levels if levels is not None else capped_levels(split_features, features, keep)).withColumn("_kept", F.lit(True))
    out = split_features
    for f in features:
        lv = F.broadcast(levels.where(F.col("feature") == f).select(F.col("value").alias(f"_{f}_v"), F.col("_kept").alias(f"_{f}_k")))
        out = out.join(lv, out[f].eqNullSafe(lv[f"_{f}_v"]), "left")
        out = out.withColumn(f"{f}_level", F.when(F.col(f"_{f}_k"), F.col(f)).otherwise(F.lit(OTHER_LEVEL))).drop(f"_{f}_v", f"_{f}_k")
    return out


def grouped_auc(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group, ties at half credit, from per-(group, score) counts.

    AUC = P(score_pos > score_neg) + 0.5 * P(equal): for each distinct score, the positives
    there beat every negative with a lower score and tie with the negatives at that score.
    """
    per_score = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    agg = with_totals_before(per_score, groups, [score], ["_neg"]).groupBy(*groups).agg(
        F.sum(F.col("_pos") * F.col("_neg_before") + 0.5 * F.col("_pos") * F.col("_neg")).alias("_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    return agg.select(*groups, F.try_divide("_wins", F.col("_p") * F.col("_n")).alias("roc_auc"))


@dataclass
class DelayModel:
    """Bin borders of the numbers, kept values of the categories, and the trees."""

    cuts: dict[str, np.ndarray]
    levels: dict[str, list[str]]
    trees: list[boosting.Tree]

    def bins(self, columns: dict[str, pa.Array]) -> np.ndarray:
        """A byte for each number and each category: the place of a kept value, or the one after them."""
        found = []
        for name, cuts in self.cuts.items():
            values = np.asarray(columns[name].to_numpy(zero_copy_only=False), float)
            found.append(np.where(np.isnan(values), 0, 1 + np.searchsorted(cuts, values)))
        for name, levels in self.levels.items():
            values = columns[name].to_numpy(zero_copy_only=False)
            found.append(np.full(len(values), len(levels) + 1))
            for place, level in enumerate(levels, 1):
                found[-1][values == level] = place
        return np.stack(found, axis=1).astype(np.uint8)

    def _of(self, use, kind: str) -> Column:
        names = [*self.cuts, *self.levels]

        @F.arrow_udf(kind)
        def apply(row: pa.Array) -> pa.Array:
            return use(self.bins({n: row.field(n) for n in names}))

        return apply(F.struct(*[F.col(c).cast("double").alias(c) for c in self.cuts], *self.levels))

    def binned(self) -> Column:
        return self._of(lambda bins: pa.array([r.tobytes() for r in bins], pa.binary()), "binary")

    def score(self) -> Column:
        """The predicted chance of a delay."""
        return self._of(lambda bins: pa.array(1 / (1 + np.exp(-boosting.scores(self.trees, bins)))), "double")


@dataclass
class TrainedModel:
    model: DelayModel
    cv_auc: float
    params: dict


def train_delay_model(
    split_features: DataFrame,
    max_iter: int = 200,
    steps=(0.05, 0.1),
    depths=(3, 6),
    folds: int = 3,
    seed: int = 42,
) -> TrainedModel | None:
    """Tune boosted trees by ``folds``-fold CV on ROC AUC over training rows; None below 100 rows or with one class.

    For each setting there is one fit for each fold and one on all training rows.
    """
    train = split_features.where("split = 'train'")
    borders = [i / (boosting.BINS - 1) for i in range(1, boosting.BINS - 1)]
    stats = train.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("classes"),
        *[F.percentile_approx(F.col(c).cast("double"), borders).alias(c) for c in NUMERIC_FEATURES],
    ).first()
    if stats["n"] < MIN_MODEL_ROWS or stats["classes"] < 2:
        return None
    levels = {f: [] for f in CATEGORICAL_FEATURES}
    for r in capped_levels(split_features).orderBy("feature", "value").collect():  # a few rows per feature
        levels[r["feature"]].append(r["value"])
    encoder = DelayModel({c: np.unique(stats[c] or []) for c in NUMERIC_FEATURES}, levels, [])
    fold = (F.abs(F.xxhash64(F.lit(seed + 1), F.col("contract_id")) % folds)).cast("int")
    rows = stored(train.select(encoder.binned().alias("bins"), F.col("label").cast("int").alias("label"), fold.alias("fold")))
    grid = [(step, depth) for step in steps for depth in depths]
    fits = boosting.train(rows, [boosting.Fit(step, depth, f, max_iter, unordered=len(levels)) for step, depth in grid for f in (*range(folds), None)])

    @F.arrow_udf("array<double>")
    def held_out_scores(bins: pa.Array, fold: pa.Array) -> pa.Array:
        """For each setting the score by the fit that did not see the row."""
        table, own = boosting.table_of(bins, np.uint8), fold.to_numpy()
        found = np.zeros((len(table), len(grid)))
        for i, fit in enumerate(fits):
            if fit.without is not None:
                unseen = own == fit.without
                found[unseen, i // (folds + 1)] = boosting.scores(fit.trees, table[unseen])
        return pa.array(list(found), pa.list_(pa.float64()))

    scored = rows.select("label", "fold", F.posexplode(held_out_scores("bins", "fold")).alias("setting", "score"))
    per_fold = grouped_auc(scored, ["setting", "fold"]).groupBy("setting").agg(F.avg("roc_auc").alias("auc"))
    best = per_fold.orderBy(F.desc_nulls_last("auc"), "setting").first()
    step, depth = grid[best["setting"]]
    encoder.trees = fits[best["setting"] * (folds + 1) + folds].trees
    return TrainedModel(encoder, best["auc"], {"stepSize": step, "maxDepth": depth})


def score_rows(model: DelayModel, split_features: DataFrame, split: str = "test") -> DataFrame:
    """``contract_id, label, score`` (predicted delay probability) of one split."""
    return split_features.where(F.col("split") == split).select("contract_id", "label", model.score().alias("score"))


def auc_band(auc: Column) -> Column:
    return F.when(auc < 0.6, "weak").when(auc < 0.7, "fair").when(auc < 0.8, "good").otherwise("strong")


def model_metrics(scored: DataFrame) -> DataFrame:
    """Held-out ROC AUC, balanced accuracy (mean per-class recall at 0.5), positive rate and band."""
    auc = grouped_auc(scored.withColumn("_g", F.lit(1)), ["_g"])
    rec = scored.withColumn("_hit", ((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))
    per_class = rec.groupBy("label").agg(F.avg("_hit").alias("recall"))
    bal = per_class.agg(F.avg("recall").alias("balanced_accuracy")).withColumn("_g", F.lit(1))
    pos = scored.agg(F.avg(F.col("label").cast("double")).alias("positive_rate")).withColumn("_g", F.lit(1))
    out = auc.join(bal, "_g").join(pos, "_g")
    return out.select("roc_auc", "balanced_accuracy", "positive_rate", auc_band(F.col("roc_auc")).alias("band"))


def permutation_importance(model: DelayModel, split_features: DataFrame, repeats: int = 5, seed: int = 42, top: int = 3) -> DataFrame:
    """Mean and standard deviation of the test AUC drop when one input feature is shuffled.

    Test rows are numbered in the order of a seeded hash. A shuffle maps number i to
    (a * i + b) mod n, with a and n coprime, so every row gives its values to exactly one row.
    All repeats share one join on the number; each joined row then yields one variant per
    feature (that feature taken from the other row), and one grouped AUC scores them all.
    """
    inputs = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    test = split_features.where("split = 'test'").select("label", *inputs, "contract_id")
    hashed = test.withColumns({"_h": F.xxhash64(F.lit(seed), F.col("contract_id")), "_row": F.lit(1), "_all": F.lit(0)})
    numbered = stored(with_totals_before(hashed, ["_all"], ["_h", "contract_id"], ["_row"]).select("label", *inputs, F.col("_row_before").alias("_n")))
    n = numbered.count()
    rng, maps = random.Random(seed), []
    while len(maps) < repeats:
        a = rng.randrange(1, max(2, n))
        if gcd(a, n) == 1 or n < 2:
            maps.append(F.struct(F.lit(len(maps)).alias("repeat"), F.lit(a).cast("decimal(19,0)").alias("a"), F.lit(rng.randrange(max(1, n))).alias("b")))
    rows = numbered.select("label", "_n", *inputs, F.explode(F.array(*maps)).alias("_map"))
    other = ((F.col("_map.a") * F.col("_n") + F.col("_map.b")) % F.lit(max(1, n))).cast("long")
    givers = numbered.select(F.col("_n").alias("_other"), F.struct(*inputs).alias("_d"))
    joined = rows.withColumn("_other", other).join(givers, "_other")
    shuffled = [F.struct(F.lit(f).alias("feature"), *[(F.col("_d")[c] if c == f else F.col(c)).alias(c) for c in inputs]) for f in inputs]
    variants = joined.select("label", "_map.repeat", F.explode(F.array(*shuffled)).alias("_v")).select("label", "repeat", "_v.*")
    whole = numbered.select("label", F.lit(-1).alias("repeat"), F.lit("").alias("feature"), *inputs)
    scored = whole.unionByName(variants).select("label", "repeat", "feature", model.score().alias("score"))
    aucs = stored(grouped_auc(scored, ["feature", "repeat"]))  # a few rows per feature
    base = aucs.where("repeat = -1").select(F.col("roc_auc").alias("_base"))
    drops = aucs.where("repeat >= 0").join(F.broadcast(base)).withColumn("drop", F.col("_base") - F.col("roc_auc"))
    stats = drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    ranked = stats.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_drop"), "feature")))
    return ranked.withColumn("top", F.col("rank") <= top).select("feature", "mean_drop", "std_drop", "rank", "top")
