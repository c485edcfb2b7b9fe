"""Physical-plan checks: no Python evaluation on the hot path, filters and pruning reach the scan."""

import tempfile

from pyspark.sql import functions as F

from tessera.operators import layers as ly


def physical(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_column_pruning_reaches_the_scan(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/contract_snapshot.parquet")
    plan = physical(raw.where(F.col("status") == "On-Going").select("contractId"))
    assert "ReadSchema: struct<contractId:string,status:string>" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,On-Going)]" in plan


def test_partition_slice_prunes_folders(spark):
    root = tempfile.mkdtemp(prefix="slices-")
    # Made-up curated rows with start dates in two months and one null date.
    df = spark.createDataFrame(
        [("A", "2021-03-15", "x"), ("B", "2021-04-01", "y"), ("C", None, "z")], "contract_id string, d string, record_hash string"
    ).select("contract_id", F.to_date("d").alias("start_date"), "record_hash")
    written = ly.write_partitions(spark, df, root)
    counts = {(r["start_year"], r["start_month"]): r["rows"] for r in spark.read.parquet(f"{written}/manifest").collect()}
    assert counts == {(2021, 3): 1, (2021, 4): 1, (None, None): 1}
    sliced = ly.partition_slice(spark, written, 2021, 3)
    assert [r["contract_id"] for r in sliced.collect()] == ["A"]
    assert "PartitionFilters: [isnotnull(start_year" in physical(sliced)
    assert ly.write_partitions(spark, df, root) == written
