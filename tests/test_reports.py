"""Reports, contractor groups and stored partitions on small made-up tables."""

import json
from datetime import date

import pytest

from tessera.operators import groups, layers, reports


def test_spending_has_every_subtotal(spark):
    rows = [("R1", 2020, "Done", False, 10.0, 8.0), ("R1", 2021, "Open", True, 5.0, None), (None, 2021, "Open", False, None, None)]
    curated = spark.createDataFrame(rows, "region_psgc_code string, infra_year long, status_name string, is_delayed boolean, project_cost double, award_amount_php double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.spending_report(curated).collect()}
    assert got["", None, None, None] == (3, 1, 15.0, 8.0)
    assert got["region_psgc_code", "R1", None, None] == (2, 1, 15.0, 8.0)
    assert got["region_psgc_code", None, None, None] == (1, 0, None, None)
    assert got["infra_year|status_name", None, 2021, "Open"] == (2, 1, 5.0, None)
    assert len(got) == 1 + 2 + 2 + 2 + 3 + 3 + 2 + 3


def test_moved_share_of_empty_values_warns(spark):
    rows = [("r0", "x", 1.0, ["a"])] + [("r1", "x", 1.0, [])] * 10 + [("r2", " \t\n", float("nan"), None)] + [("r2", "x", 1.0, [])] * 9
    raw = spark.createDataFrame(rows, "run_id string, name string, cost double, bidders array<string>")
    columns = ("name", "cost", "bidders")
    assert {tuple(r) for r in reports.empty_share_drift(raw, columns).collect()} == {(c, 0.0, 10.0, 10.0, "WARN") for c in columns}
    assert {r.status for r in reports.empty_share_drift(raw, columns, limit=10).collect()} == {"PASS"}
    assert {r.status for r in reports.empty_share_drift(raw.where("run_id = 'r0'"), columns).collect()} == {"SKIP"}


def test_contractors_are_grouped_over_others(spark):
    rows = [("A", 1), ("A", 2), ("B", 2), ("B", 3), ("C", 3), ("C", 2), ("D", 9), ("D", None), ("E", 7), ("E", 8), ("E", 8)]
    members = spark.createDataFrame(rows, "contract_id string, contractor_source_id long")
    got = {tuple(r) for r in groups.joint_venture_groups(members, lambda df: df.checkpoint()).collect()}
    assert got == {(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (7, 7, 2, 1), (8, 7, 2, 1), (9, 9, 1, 0)}


def test_staging_metrics(spark):
    rows = [([], ["W_A"]), ([], []), (["Q_B"], ["W_A", "W_C"])]
    tagged = spark.createDataFrame(rows, "_errors array<string>, _warnings array<string>")
    assert {r.metric: r.value for r in reports.staging_metrics(tagged).collect()} == {
        "rows_in": 3, "rows_staged": 2, "rows_quarantined": 1, "Q_B": 1, "W_A": 1}
    assert {r.value for r in reports.staging_metrics(tagged.limit(0)).collect()} == {0}


def test_a_damaged_partition_is_not_read(spark, tmp_path):
    rows = [(str(i), "h", date(2024, 1 + i % 2, 1) if i else None) for i in range(9)]
    curated = spark.createDataFrame(rows, "contract_id string, record_hash string, start_date date")
    root = layers.write_partitions(spark, curated, str(tmp_path))
    assert layers.write_partitions(spark, curated, str(tmp_path)) == root != layers.write_partitions(spark, curated.limit(5), str(tmp_path))
    assert layers.partition_slice(spark, root, 2024).count() == 8
    with pytest.raises(layers.SliceNotFoundError):
        layers.partition_slice(spark, root, 1999)
    curated.limit(1).write.mode("append").parquet(f"{root}/data/start_year=2024/start_month=1")
    with pytest.raises(layers.ChecksumError):
        layers.partition_slice(spark, root, 2024, 1)
    assert layers.partition_slice(spark, root, 2024, 2).count() == 4
