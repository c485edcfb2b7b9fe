"""Staging rules at their limits: each row is plain but for the values of its case. All rows are made up."""

import json

import pytest
from pyspark.sql import types as T

from tessera.functions.nested import nested_to_json, same_values

PLAIN = {
    "status": "Completed", "contractor": "NORTH ROAD WORKS (31)", "winnerNames": "NORTH ROAD WORKS", "region": "Region I",
    "source_name": "portal", "run_id": "20260122T020000Z",
}

#: Changed values, and the codes that they must give.
LIMITS = {
    "progress at its ends": ([{"progress": 0.0}, {"progress": 100.0}], set()),
    "progress past its ends": ([{"progress": -0.1}, {"progress": 100.5}], {"W_PROGRESS_RANGE"}),
    "separators in an amount": ([{"abc": "1,250,000.50"}, {"abc": " 7 "}, {"abc": ""}], set()),
    "words for an amount": ([{"abc": "seven"}, {"abc": "1 2"}], {"Q_BAD_NUMBER:abc"}),
    "year with a zero fraction": ([{"infraYear": "2021.0"}], set()),
    "year with a fraction": ([{"infraYear": "2021.4"}], {"Q_BAD_INTEGER:infraYear"}),
    "dates on one day": ([{"startDate": "2021-05-01", "completionDate": "2021-05-01"}], set()),
    "done a day too early": ([{"startDate": "2021-05-02", "completionDate": "2021-05-01"}], {"W_DATE_ORDER:completion_date"}),
    "expired a day too early": ([{"contractEffectivityDate": "2021-05-02", "expiryDate": "2021-05-01"}], {"W_DATE_ORDER:expiry_date"}),
    "no such day": ([{"startDate": "2021-02-29"}], {"Q_BAD_DATE:startDate"}),
    "no status": ([{"status": None}, {"status": "\t"}], {"W_STATUS_MISSING"}),
    "odd status": ([{"status": "Paused"}], {"W_STATUS_UNKNOWN"}),
    "winners in another order": ([{"contractor": "B-1 CO (2) / A.9 CO (3)", "winnerNames": "B-1 CO, A.9 CO"}], {"W_WINNER_NAMES_MISMATCH"}),
    "winners by letters and digits": ([{"contractor": "B-1 CO (2) / A.9 CO (3)", "winnerNames": "A.9 CO, B-1 CO"}], set()),
    "winners of nobody": ([{"contractor": None, "winnerNames": "X", "status": "For Procurement"}], {"W_WINNER_NAMES_WITHOUT_CONTRACTOR"}),
}


def test_texts_are_escaped_where_json_needs_it(spark):
    texts = ["plain", 'a "b"', "back\\slash", "line\nend", "tab\t", "\x01", "Ñandú / 漢", "", None]
    rows = spark.createDataFrame([([(t,) for t in texts],)], "v array<struct<name: string>>")
    text, count = nested_to_json("v", rows.schema["v"].dataType)
    got = rows.select(text.alias("text"), count.alias("n")).first()
    assert json.loads(got.text) == [{"name": t} for t in texts] and got.n == len(texts)
    assert got.text == json.dumps([{"name": t} for t in texts], ensure_ascii=False)


def test_copies_of_a_number_agree_by_value(spark):
    nan = float("nan")
    pairs = [(1.5, 1.5, True), (1.5, 1.25, False), (None, None, True), (nan, None, True), (nan, nan, True), (0.0, -0.0, True), (None, 0.0, False), (nan, 1.0, False)]
    rows = spark.createDataFrame(pairs, "a double, b double, same boolean")
    found = rows.select("same", same_values("a", "b", T.DoubleType(), T.DoubleType()).alias("got")).collect()
    assert [r.got for r in found] == [same for *_, same in pairs]
