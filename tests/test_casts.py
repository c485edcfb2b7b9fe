"""Column parsers against plain-Python statements of the same rules, on made-up values."""

import math
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import casts
from tessera.functions.text import clean_text

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_number(raw):
    if raw is None:
        return None, False
    text = raw.strip()
    if not text:
        return None, False
    text = text.replace(",", "")
    if not DECIMAL.match(text):
        return None, True
    value = float(text)
    if math.isinf(value):
        return None, True
    return value, False


def py_integer(raw):
    value, bad = py_number(raw)
    if value is not None and value != round(value):
        return None, True
    return (None if value is None else int(round(value))), bad


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


NUMBER_TEXTS = ["1,234.50", " 12 ", "", "  ", "N/A", "TBA", "nan", "1,2,3", "-5", "1e3", "1e400", "0x10", "1d", ".5", "5.", None, "\t7\n"]


def test_parse_number_matches_rules(spark):
    df = one_column(spark, NUMBER_TEXTS)
    p = casts.parse_number("v")
    got = {r["v"]: (r["value"], r["bad"]) for r in df.select("v", p.value.alias("value"), p.bad.alias("bad")).collect()}
    for raw in NUMBER_TEXTS:
        assert got[raw] == py_number(raw), raw


def test_parse_integer_accepts_whole_floats(spark):
    texts = ["2022", "2022.0", "2022.5", "", None, "abc", " 2021 "]
    df = one_column(spark, texts)
    p = casts.parse_integer("v")
    got = {r["v"]: (r["value"], r["bad"]) for r in df.select("v", p.value.alias("value"), p.bad.alias("bad")).collect()}
    for raw in texts:
        assert got[raw] == py_integer(raw), raw


def test_parse_datetime_formats_and_flags(spark):
    texts = {
        "2022-02-24": (datetime(2022, 2, 24), False, False, False),
        "2022-02-24 00:00:00.0000000": (datetime(2022, 2, 24), False, False, False),
        "2025-12-17T03:15:00.123456Z": (datetime(2025, 12, 17, 3, 15, 0, 123456), False, False, False),
        "2018-09-14T09:30:00+08:00": (datetime(2018, 9, 14, 1, 30), False, False, False),
        "12/09/2025 12:00:00 AM": (datetime(2025, 12, 9), False, True, False),
        "02/19/2019 04:00:00 PM": (datetime(2019, 2, 19, 16), False, True, False),
        "01/01/1900 12:00:00 AM": (None, False, True, True),
        "1900-01-01": (None, False, False, True),
        "31/02/2022": (None, True, False, False),
        "2022-02-31": (None, True, False, False),
        "2022-02-24T23:59": (datetime(2022, 2, 24, 23, 59), False, False, False),
        "2022-02-24 24:00": (None, True, False, False),
        "2022-02-24Z": (datetime(2022, 2, 24), False, False, False),
        "2022-2-24": (None, True, False, False),
        "": (None, False, False, False),
        "  ": (None, False, False, False),
    }
    df = one_column(spark, list(texts))
    df, p = casts.parse_datetime_frame(df, "v")
    rows = df.select("v", p.value.alias("t"), p.bad.alias("b"), p.used_alternate.alias("a"), p.placeholder.alias("p")).collect()
    got = {r["v"]: (r["t"], r["b"], r["a"], r["p"]) for r in rows}
    for raw, expected in texts.items():
        assert got[raw] == expected, raw


def test_parse_bool_word_lists(spark):
    texts = ["true", " YES ", "t", "1", "false", "No", "0", "f", "y", "maybe", None, ""]
    df = one_column(spark, texts)
    p = casts.parse_bool("v")
    got = {r["v"]: (r["value"], r["bad"]) for r in df.select("v", p.value.alias("value"), p.bad.alias("bad")).collect()}
    assert got["true"] == (True, False) and got[" YES "] == (True, False) and got["No"] == (False, False)
    assert got["y"] == (None, True) and got["maybe"] == (None, True)
    assert got[None] == (None, False) and got[""] == (None, False)


def test_clean_text_trims_unicode_space_and_keeps_inner(spark):
    texts = ["  a  b ", "\tx\n", " y　", "", "   ", None, "Ñ"]
    df = one_column(spark, texts)
    got = {r["v"]: r["c"] for r in df.select("v", clean_text("v").alias("c")).collect()}
    for raw in texts:
        expected = None if raw is None or not raw.strip() else raw.strip()
        assert got[raw] == expected, repr(raw)


FLOATS = [73325581.85, 100.0, 1e16, 1.5e-05, 0.0001, 0.001, -0.0, 0.0, 1234567.0, 12345678.0, -2.5, 1e22, 1.5e-300, 2.5e+100, 123.456, 9999999999999998.0]


def test_python_float_text_known_values(spark):
    df = spark.createDataFrame([(v,) for v in FLOATS], "v double")
    got = [r[0] for r in df.select(casts.python_float_text("v")).collect()]
    assert got == [repr(v) for v in FLOATS]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.decimals(min_value=-1e12, max_value=1e12, places=4, allow_nan=False, allow_infinity=False).map(float),
        min_size=1,
        max_size=20,
    )
)
def test_python_float_text_amounts(spark, values):
    # Amounts with up to four decimals: the digits Java prints are the shortest ones here.
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(casts.python_float_text("v")).collect()]
    assert got == [repr(float(v)) for v in values]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [1.015, 2.5, 0.125, 96.6, 1.23456789, -3.55555]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(casts.round_half_even(F.col("v"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
