"""Model helpers against brute-force statements, on made-up rows."""

import itertools
import random
import statistics
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import boosting
from tessera.operators import model as md
from tessera.operators.analytics import middle_values
from tessera.operators.partitioning import with_totals_before
from tessera.plans import model as plans


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_grouped_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = [(g, round(rng.random(), 1), rng.randint(0, 1)) for g in ("a", "b") for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r["roc_auc"] for r in md.grouped_auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        assert abs(got[g] - brute_auc([(s, y) for gg, s, y in rows if gg == g])) < 1e-12


def test_model_metrics_on_fixed_scores(spark):
    rows = [("c1", 1, 0.9), ("c2", 1, 0.4), ("c3", 0, 0.6), ("c4", 0, 0.1), ("c5", 0, 0.4)]
    df = spark.createDataFrame(rows, "contract_id string, label int, score double")
    m = md.model_metrics(df).collect()[0]
    assert abs(m["roc_auc"] - brute_auc([(s, y) for _, y, s in rows])) < 1e-12
    # recall of class 1 = 1/2, of class 0 = 2/3
    assert abs(m["balanced_accuracy"] - (0.5 + 2 / 3) / 2) < 1e-12
    assert abs(m["positive_rate"] - 0.4) < 1e-12
    assert m["band"] == "good"


def test_stratified_split_counts_and_repeatability(spark):
    rows = [(f"K{i:05d}", 1 if i % 7 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "contract_id string, label int")
    split = md.stratified_split(df, seed=42)
    counts = {(r["label"], r["split"]): r["n"] for r in split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        assert abs(counts[(label, "test")] - round(n * 0.2)) <= 1
        assert counts[(label, "test")] + counts[(label, "train")] == n
    again = md.stratified_split(df.repartition(5), seed=42)
    first = sorted(r["contract_id"] for r in split.where("split = 'test'").collect())
    second = sorted(r["contract_id"] for r in again.where("split = 'test'").collect())
    assert first == second


def test_capped_levels_keep_nine_most_frequent(spark):
    rows = []
    for i in range(12):
        rows += [(f"c{i}-{j}", f"cat{i:02d}", "R", 0, "train") for j in range(12 - i)]
    rows.append(("t1", "unseen", "R", 0, "test"))
    df = spark.createDataFrame(rows, "contract_id string, category string, region string, label int, split string")
    enc = {r["contract_id"]: r["category_level"] for r in md.capped_one_hot(df).collect()}
    assert enc["c0-0"] == "cat00" and enc["c8-0"] == "cat08"
    assert enc["c9-0"] == md.OTHER_LEVEL and enc["t1"] == md.OTHER_LEVEL


def test_planted_feature_ranks_first(spark):
    # Made-up model rows: the label depends on log_cost only.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        cost = rng.uniform(10, 20)
        rows.append((f"K{i:04d}", cost, rng.uniform(10, 20), rng.uniform(80, 100), rng.randint(1, 6), rng.randint(1, 3),
                     0, rng.randint(2016, 2025), rng.choice(["Roads", "Flood", "Bridge"]), rng.choice(["R1", "R2"]), int(cost > 15)))
    schema = ("contract_id string, log_cost double, log_abc double, award_to_abc_pct double, bidder_count bigint, "
              "contractor_count bigint, is_joint_venture int, infra_year bigint, category string, region string, label int")
    split = md.stratified_split(spark.createDataFrame(rows, schema)).checkpoint(eager=True)
    trained = md.train_delay_model(split, max_iter=5, steps=(0.1,), depths=(3,))
    assert trained is not None and trained.cv_auc > 0.9
    ranked = md.permutation_importance(trained.model, split, repeats=2).orderBy("rank").collect()
    assert ranked[0]["feature"] == "log_cost" and ranked[0]["top"]
    scored = md.score_rows(trained.model, split)
    assert md.model_metrics(scored).collect()[0]["roc_auc"] > 0.9


def test_model_skipped_below_minimum_rows(spark):
    rows = [(f"K{i}", 1.0, 1.0, 1.0, 1, 1, 0, 2020, "c", "r", i % 2) for i in range(50)]
    schema = ("contract_id string, log_cost double, log_abc double, award_to_abc_pct double, bidder_count bigint, "
              "contractor_count bigint, is_joint_venture int, infra_year bigint, category string, region string, label int")
    split = md.stratified_split(spark.createDataFrame(rows, schema))
    assert md.train_delay_model(split, max_iter=2, steps=(0.1,), depths=(3,)) is None


def test_queries_train_with_200_rounds(spark, monkeypatch):
    class Asked(Exception):
        pass

    def train(rows, fits):
        raise Asked({fit.rounds for fit in fits})

    # Made-up model rows.
    rows = [(f"K{i}", 1.0, 1.0, 1.0, 1, 1, 0, 2020, "c", "r", i % 2, "train") for i in range(120)]
    schema = ("contract_id string, log_cost double, log_abc double, award_to_abc_pct double, bidder_count bigint, contractor_count bigint, "
              "is_joint_venture int, infra_year bigint, category string, region string, label int, split string")
    monkeypatch.setattr(plans, "_split", lambda *_: spark.createDataFrame(rows, schema))
    monkeypatch.setattr(boosting, "train", train)
    with pytest.raises(Asked, match=r"^\{200\}$"):
        plans.delay_model(spark, "")


def test_trees_are_the_same_in_tasks_and_in_passes(spark, monkeypatch):
    # Made-up bins: the label follows the first column, and whether the second is missing.
    monkeypatch.setattr(boosting, "STORE_EVERY", 2)
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 9, (900, 3)).astype(np.uint8)
    label = ((bins[:, 0] > 4) ^ (bins[:, 1] == 0)).astype(int)
    rows = spark.createDataFrame([(b.tobytes(), int(y), i % 3) for i, (b, y) in enumerate(zip(bins, label))], "bins binary, label int, fold int").repartition(3)
    settings = [(0.3, 2, None), (0.3, 3, 1)]
    in_tasks, in_passes = (f(rows, [boosting.Fit(*s, rounds=5) for s in settings]) for f in (boosting.train_in_tasks, boosting.train_in_passes))
    for one, other in zip(in_tasks, in_passes):
        assert len(one.trees) == len(other.trees) == 5
        assert np.allclose(boosting.scores(one.trees, bins), boosting.scores(other.trees, bins))
    assert ((boosting.scores(in_tasks[0].trees, bins) > 0) == label).mean() > 0.99


def test_only_the_smaller_leaf_of_a_split_is_summed_up():
    # Made-up bins: a third of the rows has the label, and noise lets both leaves be split again.
    rng = np.random.default_rng(8)
    bins = rng.integers(0, 12, (3000, 3)).astype(np.uint8)
    label, fold, score = ((bins[:, 0] > 7) ^ (rng.random(3000) < 0.2)).astype(int), np.zeros(3000, int), np.zeros(3000)
    fit = boosting.Fit(0.3, 3, rounds=1)
    while not fit.done:
        asked = fit.asked()
        sums = asked.sums(bins, label, fold, score)
        assert np.allclose(fit._with_siblings(sums), replace(asked, open=fit.open).sums(bins, label, fold, score))
        if len(fit.open) > 1:
            assert len(asked.open) < len(fit.open) and sums[2, :, 0].sum() <= len(bins) / 2
        fit.learn(sums)
    assert (fit.trees[0].column >= 0).sum() > 3


def test_a_category_is_one_column_of_which_a_split_takes_one_value(spark):
    # Made-up rows: the label is one of five values without an order.
    values = np.arange(1000) % 5
    encoder = md.DelayModel({}, {"category": ["a", "b", "c", "d"]}, [])
    bins = encoder.bins({"category": pa.array(np.array(list("abcd?"), object)[values])})
    assert bins.shape == (1000, 1) and set(bins.ravel()) == {1, 2, 3, 4, 5}
    rows = spark.createDataFrame([(b.tobytes(), int(v == 2), 0) for b, v in zip(bins, values)], "bins binary, label int, fold int")
    for train in (boosting.train_in_tasks, boosting.train_in_passes):
        fit, = train(rows, [boosting.Fit(0.3, 1, rounds=1, unordered=1)])
        assert ((boosting.scores(fit.trees, bins) > 0) == (values == 2)).all()


def test_totals_before_and_medians(spark):
    rng = random.Random(1)
    rows = [(rng.random() < 0.8, float(rng.randrange(30)), i) for i in range(500)] + [(True, None, 500)]
    df = spark.createDataFrame(rows, "g boolean, v double, n long").repartition(5)
    got = {(r.g, r.v, r.n): r.n_before for r in with_totals_before(df.where("v is not null"), ["g"], ["v", "n"], ["n"]).collect()}
    for g in (True, False):
        own = sorted((v, n) for k, v, n in rows if k == g and v is not None)
        assert [got[g, v, n] for v, n in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    medians = {r.g: r["median"] for r in middle_values(df, "g", "v").collect()}
    assert medians == {g: statistics.median(v for k, v, _ in rows if k == g and v is not None) for g in (True, False)}
    assert middle_values(df.limit(0), "g", "v").count() == 0


def test_a_shuffle_gives_each_value_once(spark):
    # A made-up model that returns the year: the AUC of a shuffle then depends on all rows.
    class Year:
        def score(self):
            return F.col("infra_year").cast("double")

    rows = [(f"K{i}", 1.0, 1.0, 1.0, 1, 1, 0, i, "c", "r", int(i >= 50), "test") for i in range(100)]
    schema = ("contract_id string, log_cost double, log_abc double, award_to_abc_pct double, bidder_count bigint, contractor_count bigint, "
              "is_joint_venture int, infra_year bigint, category string, region string, label int, split string")
    got = {r.feature: r for r in md.permutation_importance(Year(), spark.createDataFrame(rows, schema)).collect()}
    assert 0.3 < got["infra_year"].mean_drop < 0.7 and got["infra_year"].rank == 1
    assert all(r.mean_drop == 0 for f, r in got.items() if f != "infra_year")
