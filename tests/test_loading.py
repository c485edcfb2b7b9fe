"""Load rules, upserts and the target diff, on made-up rows that differ in one value each."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import loading

SCHEMA = (
    "contract_id string, project_cost double, physical_accomplishment double, start_date date, infra_year bigint, "
    "is_delayed boolean, status_name string, record_hash string"
)
SOUND = {"contract_id": "sound", "project_cost": 0.0, "physical_accomplishment": 100.0, "status_name": "Terminated", "record_hash": "0f" * 32}


def rows(spark, *changes):
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple((SOUND | c).get(n) for n in names) for c in changes], SCHEMA)


@pytest.mark.parametrize(
    ("change", "codes"),
    [
        ({}, None),
        ({"project_cost": None, "physical_accomplishment": None}, None),
        ({"contract_id": "\t "}, "MISSING_CONTRACT_ID"),
        ({"project_cost": -0.01}, "NEGATIVE_PROJECT_COST"),
        ({"physical_accomplishment": 100.5}, "PROGRESS_OUT_OF_RANGE"),
        ({"status_name": " "}, "MISSING_STATUS"),
        ({"record_hash": "0F" * 32}, "BAD_RECORD_HASH"),
        ({"record_hash": None, "contract_id": None, "status_name": None}, "MISSING_CONTRACT_ID MISSING_STATUS BAD_RECORD_HASH"),
    ],
)
def test_rules(spark, change, codes):
    row = loading.load_constraints(rows(spark, change)).first()
    assert row.error_codes == (codes and "|".join(f"Q_LOAD_{c}" for c in codes.split())) and row.loadable == (codes is None)


def test_every_copy_of_a_key_is_rejected(spark):
    found = loading.load_constraints(rows(spark, {}, {"contract_id": " sound"}, {"contract_id": "other"})).collect()
    assert sorted((r.contract_id, r.loadable) for r in found) == [(" sound", False), ("other", True), ("sound", False)]


def test_upsert_and_diff(spark):
    given = rows(spark, *[{"contract_id": k, "record_hash": h} for k, h in (("same", "1"), ("moved", "2"), ("unhashed", None), ("left", "4"))])
    target = given.withColumns({"pipeline_run_id": F.lit("old"), "loaded_at_utc": F.lit(datetime(2020, 1, 1))})
    batch = rows(spark, *[{"contract_id": k, "record_hash": h, "project_cost": 5.0} for k, h in (("same", "1"), ("moved", "3"), ("unhashed", "9"), ("fresh", "5"))])
    got = {r.contract_id: (r.outcome, r.pipeline_run_id, r.project_cost) for r in loading.hash_upsert(batch, target, "new", datetime(2021, 1, 1)).collect()}
    assert got == {
        "same": ("unchanged", "old", 0.0), "moved": ("updated", "new", 5.0), "unhashed": ("updated", "new", 5.0),
        "fresh": ("inserted", "new", 5.0), "left": ("kept", "old", 0.0),
    }
    assert {tuple(r) for r in loading.target_diff(batch, target).collect()} == {
        ("moved", "hash_differs", "FAIL"), ("unhashed", "hash_differs", "FAIL"), ("fresh", "missing_in_target", "FAIL"), ("left", "extra_in_target", "WARN"),
    }
