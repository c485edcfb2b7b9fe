"""Peak load, monthly spending, rival bidders, search, bulletins and forecasts against plain Python. All rows are made up."""

import hashlib
import json
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tessera.operators import bidding, forecast, periods, search
from tessera.sources.bulletins import HEADER, bulletin_lines, check_awards

AS_OF = date(2024, 6, 15)


def a_day(rng):
    return rng.choice([None, *[date(2024, 1, 1) + timedelta(rng.randrange(250)) for _ in range(8)]])


def test_peak_load_equals_a_count_of_each_day(spark):
    rng = random.Random(3)
    contracts = [(f"C{i}", rng.choice(["On-Going", "Completed", None]), a_day(rng), a_day(rng), rng.choice([None, 1.0, 2.5, 8.0])) for i in range(120)]
    members = [(f"C{rng.randrange(125)}", rng.choice([1, 1, 1, 2, 3, None])) for _ in range(200)]
    got = periods.peak_load(
        spark.createDataFrame(contracts, "contract_id string, status string, start_date date, completion_date date, award_amount_php double"),
        spark.createDataFrame(members, "contract_id string, contractor_source_id long"), AS_OF,
    )
    running = {}
    for key, status, start, done, award in contracts:
        end = AS_OF if status == "On-Going" else done and min(done, AS_OF)
        if start and end and start <= end:
            running[key] = (start, end, award)
    own = defaultdict(list)
    for key, firm in set(members):
        if firm is not None and key in running:
            own[firm].append(running[key])
    expected = set()
    for firm, spans in own.items():
        days = Counter(s + timedelta(d) for s, e, _ in spans for d in range((e - s).days + 1))
        peak = min(d for d, n in days.items() if n == max(days.values()))
        awards = [a for s, e, a in spans if s <= peak <= e and a is not None]
        expected.add((firm, days[peak], peak, sum(awards) if awards else None, days[AS_OF]))
    assert {tuple(r) for r in got.select("contractor_source_id", "peak_contracts", "peak_date", "peak_value", "running_now").collect()} == expected


def test_spending_is_spread_over_days(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["R1", "R2", None]), rng.choice([None, 100.0, 7.0]), a_day(rng), a_day(rng), a_day(rng)) for _ in range(150)]
    curated = spark.createDataFrame(rows, "region_psgc_code string, award_amount_php double, start_date date, completion_date date, expiry_date date")
    spending, contracts = defaultdict(float), Counter()
    for region, award, start, done, expiry in rows:
        end = done or expiry
        if award is None or not start or not end or end < start:
            continue
        days = [start + timedelta(d) for d in range((end - start).days + 1)]
        for day in days:
            spending[day.replace(day=1), region] += award / len(days)
        contracts.update({(day.replace(day=1), region) for day in days})
    got = {(r.month, r.region_psgc_code): (r.contracts, r.spending) for r in periods.monthly_spending(curated).collect()}
    assert got == {key: (contracts[key], pytest.approx(spending[key])) for key in spending}


def test_joint_winners_are_no_rivals(spark):
    rows = [
        ("1", ["a  corp", "B", "C", "b", None, " "], "A Corp, B"), ("2", ["C", "A corp"], "c"), ("3", ["B"], "B"), ("4", [], "B"), ("5", None, None), ("6", ["C", "B"], None),
    ]
    staged = spark.createDataFrame([(k, None if b is None else json.dumps([{"name": n} for n in b]), w) for k, b, w in rows], "contract_id string, bidders_json string, winner_names_raw string")
    with_bids = bidding.with_bids(staged)
    bids = with_bids.selectExpr("contract_id", "inline(bids)")
    assert {tuple(r) for r in bids.where("contract_id < '3'").collect()} == {("1", "A CORP", True), ("1", "B", True), ("1", "C", False), ("2", "A CORP", False), ("2", "C", True)}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in bidding.rival_pairs(with_bids, bids).collect()}
    assert got == {("A CORP", "C"): (2, 1, 1, pytest.approx(2 * 4 / (2 * 3))), ("B", "C"): (2, 1, 0, pytest.approx(2 * 4 / (3 * 3)))}


def best_matches(texts, query, top):
    words = {key: [w.lower() for w in re.findall(r"[^\W_]+", text or "")] for key, text in texts}
    mean = sum(map(len, words.values())) / len(words)
    scores = Counter()
    for word in {w.lower() for w in re.findall(r"[^\W_]+", query)}:
        n = sum(word in own for own in words.values())
        for key, own in words.items():
            if f := own.count(word):
                scores[key] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
    return sorted(((-round(s, 6), key) for key, s in scores.items()))[:top]


@pytest.mark.parametrize("top", [3, 150])
def test_search_equals_scoring_every_text(spark, tmp_path, top):
    rng = random.Random(5)
    common, rare = ["of", "the", "Road", "ROAD"], [f"Peñasco{i}" for i in range(40)]
    texts = [(f"T{i}", " ".join(rng.choices(common, k=rng.randrange(1, 30)) + rng.sample(rare, rng.randrange(3)))) for i in range(300)] + [("N", None), ("E", ""), ("P", "-- __ !")]
    queries = ["road of the Peñasco7", "PEÑASCO1-of_Peñasco2", "of", "the the road", "nowhere", "?", *[f"{r} of the" for r in rare[:9]]]

    def write(name, df):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    tables = search.build_index(spark.createDataFrame(texts, "id string, text string"), write)
    words = write("words", tables["words"])
    postings = spark.read.parquet(str(tmp_path / "postings"))
    for asked in (queries, queries[:1]):
        got = defaultdict(list)
        for r in search.search(postings, words, spark.createDataFrame([(q,) for q in asked * 2], "query string"), top).orderBy("query", "rank").collect():
            got[r.query].append((r["rank"], r.id, r.score))
        expected = {q: [(i + 1, key, pytest.approx(-s, abs=2e-6)) for i, (s, key) in enumerate(best_matches(texts, q, top))] for q in asked}
        assert got == {q: rows for q, rows in expected.items() if rows}


def test_bulletins_are_read_line_by_line(spark):
    def file(number, lines, pinned=None, source="regional_bulletin"):
        content = "\n".join(lines).encode()
        return number, source, datetime(2026, 1, number), hashlib.sha256(content).hexdigest() if pinned is None else pinned, bytearray(content)

    files = [
        file(1, [HEADER, "A,1,R,x", " B ,\t2.5 ,R,", "C,N/A,R,x", "D,5,R,x", "E,9,R,x", ""]), file(2, [HEADER, "A,8,R,x", "A,7,R,x", ",1,R,x", "F,1,000,R,x"]),
        file(3, [HEADER, "A,0,R,x"], "00"), file(4, ["id,amount", "A,0"]), file(5, [HEADER, "A,0,R,x"], source="other"), file(6, [""]),
    ]
    lines = bulletin_lines(spark.createDataFrame(files, "file_id long, source_name string, fetched_at timestamp, expected_sha256 string, content binary"))
    assert {(r.file_id, r.line, r.problem) for r in lines.where("problem IS NOT NULL").collect()} == {
        (2, 4, "no_contract_id"), (2, 5, "not_four_fields"), (3, None, "hash_not_as_pinned"), (4, None, "other_header"), (6, None, "other_header")}
    run = [("A", [], 7.000001), ("B", [], 2.6), ("C", [], 1.0), ("D", ["Q_X"], 5.0), ("D", ["Q_X"], 5.0), (None, ["Q_Y"], 1.0)]
    got = check_awards(lines, spark.createDataFrame(run, "contract_id string, _errors array<string>, award_amount_php double"))
    assert {tuple(r) for r in got.collect()} == {
        ("A", "same", 7.0, 7.000001), ("B", "differs", 2.5, 2.6), ("C", "no_amount", None, 1.0), ("D", "quarantined", 5.0, None), ("E", "unknown", 9.0, None)}


def test_forecast_tells_what_the_next_run_says(spark):
    rng = random.Random(6)
    kind = "run_id string, contract_id string, status string, progress_pct double, days_since_start int, days_to_expiry int, planned_days int, log_award double, infra_year long, category string, region string"

    def row(run, i, status, progress):
        return run, f"C{i}", status, progress, 10, None, 30, rng.random(), 2024, "x", rng.choice("RS")

    rows = []
    for i in range(400):
        progress = rng.uniform(0, 100)
        rows.append(row("r1", i, "On-Going", progress))
        if i % 10:  # the others are not in the next run
            rows.append(row("r2", i, "Completed" if progress + rng.gauss(0, 10) > 60 else rng.choice(["On-Going", None]), progress))
    runs = spark.createDataFrame(rows, kind)
    found = forecast.with_outcomes(runs, ["r1", "r2"])
    scored = forecast.forecast(found).collect()
    assert len(scored) == 360 + sum(r[0] == "r2" and r[2] == "On-Going" for r in rows)
    done, open_ = ([r.probability for r in scored if r.completed is c] for c in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in done for b in open_) / len(done) / len(open_) > 0.9
    assert set(forecast.forecast(found.repartition(7)).collect()) == set(scored)
    assert {r.probability for r in forecast.forecast(found.where("completed IS NULL OR contract_id < 'C2'").where("completed IS NULL OR completed")).collect()} == {None}
    assert forecast.with_outcomes(runs.where("run_id = 'r1'"), ["r1"]).where("completed IS NULL").count() == 400
