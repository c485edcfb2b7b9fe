"""Jobs over whole tables: what a second run, a changed table or a deep record does. All rows are made up."""

from pyspark.sql import functions as F

from tessera.operators import layers
from tessera.plans.contracts import latest_run_scan
from tessera.plans.layers import snapshot_change_feed


def test_a_rewritten_table_gives_new_rows(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/contract_snapshot.parquet")
    path = str(tmp_path / "contract_snapshot.parquet")
    latest = raw.agg(F.max("run_id")).first()[0]
    one = raw.where(F.col("run_id") == latest).limit(5)
    one.write.parquet(path)
    assert latest_run_scan(spark, str(tmp_path)).count() == 5
    one.limit(3).write.mode("overwrite").parquet(path)
    assert latest_run_scan(spark, str(tmp_path)).count() == 3


def test_changes_between_runs_see_which_column_is_null(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/contract_snapshot.parquet").where("trim(contractId) <> ''").limit(1)
    rows = [("A", "r1", "x", None), ("A", "r2", None, "x"), ("B", "r1", "x", "x"), ("B", "r2", "x", "x"), ("C", "r2", "x", "x"), ("D", "r1", "x", "x")]
    made = spark.createDataFrame(rows, "contractId string, run_id string, category string, province string")
    raw.drop(*made.columns).crossJoin(made).select(*raw.columns).write.parquet(str(tmp_path / "contract_snapshot.parquet"))
    got = {r.contract_id: r.change for r in snapshot_change_feed(spark, str(tmp_path)).collect()}
    assert got == {"A": "changed", "B": "unchanged", "C": "new", "D": "gone"}


def test_a_finished_layer_is_left_alone(spark, tmp_path):
    root, rows = str(tmp_path / "layer"), spark.range(4)
    assert [r.status for r in layers.publish_tables(spark, {"t": rows}, root).collect()] == ["written"]
    again = layers.publish_tables(spark, {"t": spark.range(9)}, root).collect()
    assert [(r.rows, r.status) for r in again] == [(4, "unchanged")]
    assert layers.publish_tables(spark, {"t": spark.range(9)}, root, rebuild=True).first().rows == 9
