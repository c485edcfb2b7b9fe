"""The streaming page upsert gives the same table when stopped and restarted."""

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from tessera.streaming.pages import latest_records, run_page_stream

# Made-up stored pages: the same contract fetched twice, and a page fetched again later.
PAGES = [
    (1, "r1", 1, datetime(2025, 1, 1, 10), json.dumps({"items": [{"contractId": "A", "budget": 1, "status": "On-Going"}]})),
    (2, "r1", 2, datetime(2025, 1, 1, 11), json.dumps({"items": [{"contractId": " B ", "budget": "2", "status": "Completed"}]})),
    (3, "r2", 1, datetime(2025, 1, 2, 9), json.dumps({"data": {"data": [{"contractId": "A", "budget": 5, "status": "Completed"}]}})),
    (4, "r2", 2, datetime(2025, 1, 2, 9), "<html>oops</html>"),
]
SCHEMA = "page_id long, run_id string, page_no int, fetched_at timestamp, body string"


def test_latest_record_per_contract(spark):
    df = spark.createDataFrame(PAGES, SCHEMA)
    got = {r["contract_id"]: (r["budget"], r["status"], r["page_id"]) for r in latest_records(df).collect()}
    assert got == {"A": ("5", '"Completed"', 3), "B": ('"2"', '"Completed"', 2)}


def test_restart_neither_loses_nor_repeats(spark):
    src = tempfile.mkdtemp(prefix="pages-src-")
    out = tempfile.mkdtemp(prefix="pages-out-")
    df = spark.createDataFrame(PAGES, SCHEMA)
    df.where("page_id <= 2").coalesce(1).write.mode("append").parquet(src)
    first = run_page_stream(spark, src, "*.parquet", f"{out}/table", f"{out}/cp")
    assert first.count() == 2
    df.where("page_id > 2").coalesce(1).write.mode("append").parquet(src)
    second = run_page_stream(spark, src, "*.parquet", f"{out}/table", f"{out}/cp")
    third = run_page_stream(spark, src, "*.parquet", f"{out}/table", f"{out}/cp")
    expected = {r["contract_id"]: r["budget"] for r in latest_records(df).collect()}
    assert {r["contract_id"]: r["budget"] for r in second.collect()} == expected
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))
    assert second.where(F.col("contract_id") == "A").first()["fetched_at"] == datetime(2025, 1, 2, 9)
