"""Region matching, curated figures, record hashes and analysis on made-up rows."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import record_hash
from tessera.functions.regions import region_keys
from tessera.operators import analytics, curation

PLACES = [
    (" 01", "Region II (Lower Fen) ", "Reg "), ("02", "Region II-B (Upper Fen)", "Reg"), ("03", "Salt Coast Region", "Reg"),
    ("04", "Port Ward (Harbour) (PW)", "Reg"), ("05", "Mill Region (Harbour)", "Reg"), ("0199", "Fen Town", "City"),
]


@pytest.fixture(scope="module")
def regions(spark):
    return curation.gazetteer_level(spark.createDataFrame(PLACES, "psgc_code string, name string, geographic_level string"))


def test_one_level_of_the_gazetteer(regions):
    assert sorted(map(tuple, regions.collect()))[0] == ("01", "Region II (Lower Fen)") and regions.count() == 5


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("region  ii-b\t(Upper fen)", {"REGION II-B", "UPPER FEN"}),
        ("Region II", {"REGION II"}),
        ("SUBREGION II", {"SUBREGION II"}),
        ("Region Inland", {"REGION INLAND"}),
        ("Port (A) Ward ( b ) ()", {"PORT WARD", "A", "B"}),
        ("Open (bracket", {"OPEN (BRACKET"}),
    ],
)
def test_region_keys(spark, name, keys):
    found = spark.range(1).select(region_keys(F.lit(name))).first()[0]
    assert len(found) == len(set(found)) and set(found) - {"REGION II-B (", ""} >= keys


def test_labels_match_by_key_and_else_by_alias(spark, regions):
    aliases = spark.createDataFrame([(" salt  coast", "SALT"), ("Region II", "Mill"), ("wards", "Region")], "alias string, target string")
    want = {
        "Region II": ("01", "matched"),  # a key wins over the alias
        "UPPER  fen": ("02", "matched"), "Salt Coast": ("03", "matched"), "pw": ("04", "matched"),
        "Harbour": (None, "ambiguous"), "Wards": (None, "ambiguous"), "Elsewhere": (None, "unmatched"),
    }
    labels = spark.createDataFrame([(label,) for label in want], "region_label string")
    assert {r.region_label: (r.psgc_code, r.match_status) for r in curation.match_labels(labels, regions, aliases).collect()} == want


def test_award_figures_and_delays(spark):
    as_of = date(2026, 1, 22)
    # Approved budget, award, status, expiry date and progress; then savings, percentage and whether it is late.
    cases = [
        (200.0, 150.0, "On-Going", date(2026, 1, 21), 99.0, 50.0, 75.0, True),
        (3.0, 1.0, "On-Going", as_of, 99.0, 2.0, 33.3333, False),
        (0.0, 1.0, "On-Going", date(2020, 1, 1), 100.0, -1.0, None, False),
        (None, 1.0, "Completed", date(2020, 1, 1), 5.0, None, None, False),
        (5.0, None, "On-Going", None, 5.0, None, None, False),
        (5.0, 5.0, "On-Going", date(2020, 1, 1), None, 0.0, 100.0, False),
    ]
    rows = spark.createDataFrame([(i, *c[:5]) for i, c in enumerate(cases)], "n int, abc double, award double, status string, expiry date, progress double")
    got = rows.orderBy("n").select(
        curation.award_savings(F.col("abc"), F.col("award")), curation.award_to_abc_pct(F.col("abc"), F.col("award")),
        curation.delay_flag(F.col("status"), F.col("expiry"), F.col("progress"), as_of),
    ).collect()
    assert [tuple(r) for r in got] == [c[5:] for c in cases]


def test_record_hash_of_written_out_text(spark):
    rows = [
        ("a", 1234567.5, 7, True, date(2020, 2, 3), datetime(2020, 2, 3, 4, 5), "Ñ", "a|1234567.5|7|true|2020-02-03|2020-02-03T04:05:00|Ñ"),
        ("b", 1e16, -1, False, None, datetime(2020, 2, 3, 4, 5, 6, 70), "", "b|1e+16|-1|false||2020-02-03T04:05:06.000070|"),
        ("c", 0.00001, None, None, None, None, None, "c|1e-05|||||"),
    ]
    df = spark.createDataFrame(rows, "id string, cost double, n bigint, flag boolean, d date, ts timestamp_ntz, name string, text string")
    for r in df.select("text", record_hash(df, df.columns[:-1]).alias("hash")).collect():
        assert r.hash == hashlib.sha256(r.text.replace("|", "\x1f").encode()).hexdigest(), r.text


def test_merge_codes(spark):
    df = spark.createDataFrame([("W_Z|W_C", ["W_M", "W_C"]), (None, []), ("", ["W_C"])], "old string, new array<string>")
    assert [r[0] for r in df.select(curation.merge_codes(F.col("old"), F.col("new"))).collect()] == ["W_C|W_M|W_Z", None, "W_C"]


def test_rates_per_region(spark):
    rows = [("1", "On-Going", True)] * 3 + [("1", "Completed", False), ("2", "On-Going", False), (None, "On-Going", True), ("9", "Completed", False)]
    curated = spark.createDataFrame(rows, "region_psgc_code string, status_name string, is_delayed boolean")
    people = spark.createDataFrame([("1", "One", 300_000), ("2", "Two", 70_000), ("3", "Three", 10), ("4", "Four", 0)], "psgc_code string, psgc_name string, population long")
    rates = analytics.per_capita(curated, people)
    got = {r.psgc_code: tuple(r)[3:] for r in rates.collect()}
    assert got == {"1": (4, 3, 3, 1.33, 1.0, 1.0), "2": (1, 1, 0, 1.43, 1.43, 0.0), "3": (0, 0, 0, 0.0, 0.0, 0.0)}
    extremes = {r.measure: (r.psgc_name, r.value) for r in analytics.region_extremes(rates).collect()}
    assert extremes == {
        "delay_rate_max": ("One", 1.0), "delay_rate_min": ("Two", 0.0), "delayed_per_100k_max": ("One", 1.0), "delayed_per_100k_min": ("Two", 0.0),
        "no_contracts": ("Three", None),
    }


def test_delay_figures(spark):
    rows = [("On-Going", True, 10.0, "R"), ("On-Going", True, 30.0, "R"), ("On-Going", True, None, "R"), ("On-Going", False, 8.0, None), ("Completed", False, 99.0, "R")]
    curated = spark.createDataFrame(rows, "status_name string, is_delayed boolean, project_cost double, region string")
    assert tuple(analytics.delay_summary(curated).first()) == (4, 3, 75.0, 20.0, 8.0, 2.5)
    assert tuple(analytics.delay_summary(curated.limit(0)).first()) == (0, 0, 0.0, None, None, None)
    assert {tuple(r) for r in analytics.delay_rate_by_region(curated, 1).collect()} == {("R", 3, 1.0), ("Unknown", 1, 0.0)}
    bins = {(r.is_delayed, r.bin): r.contracts for r in analytics.cost_histogram(curated).collect()}
    assert bins == {(True, 1): 1, (True, 40): 1, (False, 1): 1}
    profile = {r.column_name: (r.nulls, r.rows) for r in analytics.null_profile(curated).collect()}
    assert profile == {"project_cost": (1, 5), "region": (1, 5)}
    sample = analytics.seeded_sample(curated.withColumn("contract_id", F.monotonically_increasing_id().cast("string")), 3)
    assert sample.count() == 3
