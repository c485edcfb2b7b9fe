"""Stored layers, targets, contract history, near places, the portal and landed files. All rows are made up."""

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.operators import history, nearby, reports, store
from tessera.operators.loading import LOAD_COLUMNS
from tessera.operators.partitioning import TASK_ROWS, spread, stored
from tessera.plans import layers as plans
from tessera.plans.contracts import curate_contracts
from tessera.sources import files

TABLES = ("contract_snapshot", "psgc_gazetteer", "region_aliases", "load_target")


@pytest.fixture(scope="module")
def own_tables(spark, small_dir, tmp_path_factory):
    """A folder of its own with few contracts, which tests may rewrite."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (df.limit(60) if name == "contract_snapshot" else df).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_second_refresh_changes_nothing_and_new_input_is_seen(spark, own_tables):
    first = plans.refresh_contracts(spark, own_tables).collect()
    assert [r.step for r in first] == ["stage", "curate", "partition", "load"] and {r.status for r in first} == {"complete"}
    assert all(r.rows_in == r.rows_kept + r.rows_quarantined for r in first)
    target = store.Target.named(spark, "refresh", own_tables)
    before = sorted(map(tuple, target.rows().collect()), key=repr)
    again = plans.refresh_contracts(spark, own_tables).collect()
    assert {r.status for r in again} == {"unchanged"} and [r[:4] for r in again] == [r[:4] for r in first]
    assert sorted(map(tuple, target.rows().collect()), key=repr) == before
    assert {r.status for r in plans.reconcile_layers(spark, own_tables).collect()} == {"PASS"}

    path = f"{own_tables}/region_aliases.parquet"
    spark.createDataFrame([("Nowhere", "None")], "alias string, target string").write.mode("overwrite").parquet(path)
    assert [r.status for r in plans.refresh_contracts(spark, own_tables).collect()] == ["unchanged", "complete", "complete", "complete"]

    raw = stored(spark.read.parquet(f"{own_tables}/contract_snapshot.parquet"))
    raw.limit(5).write.mode("overwrite").parquet(f"{own_tables}/contract_snapshot.parquet")
    checks = {r.check_name: r.status for r in plans.reconcile_layers(spark, own_tables).collect()}
    assert checks["raw_to_staged"] == "FAIL"  # the layers are older than the run
    assert curate_contracts(spark, own_tables).count() <= 5


def test_an_unfinished_layer_is_built_again(spark):
    def broken(write):
        write("half", spark.range(3))
        raise RuntimeError("made up")

    with pytest.raises(RuntimeError):
        store.stored_layer(spark, "broken", "a", broken)
    layer = store.stored_layer(spark, "broken", "a", lambda write: {"t": spark.range(4)})
    assert layer.new and layer.table("t").count() == 4
    assert not store.stored_layer(spark, "broken", "a", broken).new
    assert store.stored_layer(spark, "broken", "a", lambda write: {"t": spark.range(5)}, rebuild=True).new


def test_loads_build_on_each_other_and_write_touched_buckets_only(spark, tmp_path):
    schema = "contract_id string, project_cost double, physical_accomplishment double, start_date date, infra_year bigint, is_delayed boolean, status_name string, record_hash string"

    def batch(**hashes):
        return spark.createDataFrame([(k, 1.0, 1.0, None, None, False, "Completed", h) for k, h in hashes.items()], schema).select(*LOAD_COLUMNS)

    spark.createDataFrame([], schema + ", pipeline_run_id string, loaded_at_utc timestamp").write.parquet(f"{tmp_path}/load_target.parquet")
    target = store.Target.named(spark, "test", str(tmp_path))
    day = datetime(2026, 1, 1, tzinfo=timezone.utc)
    everything = {f"K{i}": "a" for i in range(300)}
    assert target.load(batch(**everything), "r1", day)[1] == {"inserted": 300, "updated": 0, "unchanged": 0}
    _, folders = target._folders()
    assert target.load(batch(**everything), "r2", day)[1] == {"inserted": 0, "updated": 0, "unchanged": 300}
    assert target._folders() == (1, folders)
    outcomes, counts = target.load(batch(K1="b", NEW="c"), "r3", day)
    assert counts == {"inserted": 1, "updated": 1, "unchanged": 0} and outcomes.where("outcome = 'kept'").count() == 299
    version, after = target._folders()
    assert version == 2 and 1 <= sum(after[b] != folders.get(b) for b in after) <= 2
    rows = {r.contract_id: r.pipeline_run_id for r in target.rows().collect()}
    assert len(rows) == 301 and rows["K1"] == rows["NEW"] == "r3" and rows["K2"] == "r1"


def test_history_opens_a_version_for_each_change(spark):
    schema = "contract_id string, status string, progress_pct double, budget_php double, award_amount_php double, expiry_date date"
    runs = {
        "r1": [("A", "On-Going", 10.0, 5.0, None, None), ("B", "Completed", None, None, None, None)],
        "r2": [("B", "Completed", None, None, None, None), ("C", None, None, None, None, None)],  # A is missing here
        "r3": [("A", "On-Going", 10.0, 5.0, None, None), ("B", "Completed", None, 1.0, None, None), ("C", None, None, None, None, None)],
        "r4": [("A", "Completed", 100.0, 5.0, None, None), ("B", "Completed", None, None, None, None)],
    }
    versions = None
    for run, rows in runs.items():
        own = stored(history.new_versions(versions, spark.createDataFrame(rows, schema), run))
        versions = own if versions is None else versions.unionByName(own)
    got = sorted((r.contract_id, r.version, r.valid_from_run, r.valid_to_run) for r in history.closed_versions(versions).collect())
    assert got == [("A", 1, "r1", "r4"), ("A", 2, "r4", None), ("B", 1, "r1", "r3"), ("B", 2, "r3", "r4"), ("B", 3, "r4", None), ("C", 1, "r2", None)]


def plain_nearest(places):
    def km(a, b):
        lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
        half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
        return round(2 * 6371.0088 * math.asin(math.sqrt(half)), 3)

    return {i: min(((km(spot, other), j) for j, k, *other in places if k == kind and j != i), default=(None, None)) for i, kind, *spot in places}


def test_nearest_place_equals_a_plain_search(spark):
    rng = random.Random(8)
    places = [(f"S{i:03}", rng.choice("ab"), rng.uniform(4, 21.5), rng.uniform(116, 127)) for i in range(80)]
    places += [(f"T{i:03}", "a", 14.5 + rng.randrange(40) * 1e-6, 121.0) for i in range(120)]  # a crowd within four metres
    places += [(f"U{i:03}", "b", 10.0, 120.0) for i in range(30)]  # one spot
    places += [("V1", "far", 4.0, 116.0), ("V2", "far", 21.5, 127.0), ("W", "alone", 5.0, 118.0)]
    df = spark.createDataFrame(places, "id string, kind string, lat double, lon double").repartition(4)
    got = {r.id: (r.distance_km, r.nearest_id) for r in nearby.nearest_of_kind(df, stored).collect()}
    want = plain_nearest(places)
    assert {i for i in want if got[i] != want[i]} == set()


def test_portal_records_against_a_run(spark):
    staged = spark.createDataFrame([("A", "Open", 100.0), ("B", None, None), ("C", "Open", 7.0), ("D", "Open", 1.0)], "contract_id string, status string, budget_php double")
    records = [("A", '" Open "', '"100.00000001"'), ("B", "null", '"n/a"'), ("C", '"open"', "7.0"), ("Q", '"Open"', "1,0"), ("P", '"Open"', "6056831.0")]
    portal = reports.portal_values(spark.createDataFrame([(i, s, b if b != "1,0" else '"1,000"') for i, s, b in records], "contract_id string, status string, budget string"))
    got = {r.contract_id: tuple(r)[1:] for r in reports.reconcile_portal(staged, spark.createDataFrame([("Q",), ("Q",), (None,)], "contract_id string"), portal).collect()}
    assert got == {
        "A": ("same", "Open", "Open", 100.0, 100.00000001), "B": ("same", None, None, None, None), "C": ("differs", "Open", "open", 7.0, 7.0),
        "D": ("staged_only", "Open", None, 1.0, None), "Q": ("quarantined", None, "Open", None, 1000.0), "P": ("portal_only", None, "Open", None, 6056831.0),
    }
    totals = {(r.side, r.status): (r.contracts, r.budget) for r in reports.totals_by_status(staged, portal).collect()}
    assert totals["staged", "Open"] == (3, 108.0) and totals["portal", "open"] == (1, 7.0)


def test_landed_files_are_admitted_once(spark, tmp_path):
    data = {"x": b"one\n", "y": b"two\n"}
    sums = {k: __import__("hashlib").sha256(v).hexdigest() for k, v in data.items()}
    rows = [(1, "s", sums["x"], "x"), (2, "s", sums["x"], "x"), (3, "t", sums["x"], "x"), (4, "s", None, "y"), (5, "s", sums["y"].upper(), "y"), (6, "s", sums["y"], "y")]
    landed = spark.createDataFrame(
        [(i, source, "r", f"f{i}", "u", 200, datetime(2026, 1, 1), pin, bytearray(data[k])) for i, source, pin, k in rows],
        "file_id long, source_name string, run_id string, relative_path string, url string, status_code int, fetched_at timestamp, expected_sha256 string, content binary",
    )
    manifest = spark.createDataFrame([("s", sums["y"])], "source_name string, sha256 string")
    raw, entries = f"{tmp_path}/raw", f"{tmp_path}/entries"
    want = {1: "stored", 2: "unchanged", 3: "stored", 4: "rejected", 5: "rejected", 6: "unchanged"}
    for _ in range(2):
        out = files.admit_payloads(landed, manifest, store.read_if_there(spark, entries), raw, entries)
        assert {r.file_id: r.outcome for r in out.collect()} == want
        assert spark.read.parquet(raw).count() == spark.read.parquet(entries).count() == 2


def test_manifest_is_checked_against_files(spark):
    landed = spark.createDataFrame([("s", "r", "a", bytearray(b"h\n1\n")), ("s", "r", "b", bytearray(b"h\n"))], "source_name string, run_id string, relative_path string, content binary")
    good = {r.relative_path: r.h for r in landed.select("relative_path", F.sha2("content", 256).alias("h")).collect()}
    rows = [("s", "r", " a ", good["a"], 4, None), ("s", "r", "b", "0" * 64, 2, None), ("s", "r", "gone", good["a"], 4, None)]
    manifest = spark.createDataFrame(rows, "source_name string, run_id string, file string, sha256 string, bytes long, rows long")
    assert {r.file: r.status for r in files.verify_manifest(manifest, landed).collect()} == {"a": "ok", "b": "modified", "gone": "missing"}


def test_rows_are_dealt_out_when_a_scan_leaves_most_partitions_empty(spark):
    uneven = spark.range(0, 8000, 1, numPartitions=8).where("id < 1000")  # all in the first partition
    sizes = [len(rows) for rows in spread(uneven).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 250


def test_tasks_do_not_grow_with_the_table(spark):
    rows = spread(spark.range(0, 8 * TASK_ROWS, 1, numPartitions=1))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8 * TASK_ROWS and max(sizes) <= TASK_ROWS


def test_wide_projections_of_a_layer_are_compiled_in_small_methods(spark):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)

    def build(write):
        seen.append(spark.conf.get(name))
        return {"t": spark.range(3)}

    assert store.stored_layer(spark, "small_methods", "made up", build).table("t").count() == 3
    assert seen == ["8000"] and spark.conf.get(name) == before
