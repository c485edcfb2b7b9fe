"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import math

import duckdb
import pytest

from tessera.plans import contracts

CASES = [
    (contracts.clean_text_values, contracts.CLEANED_TEXT_VALUES_SQL),
    (contracts.parse_bool_values, contracts.BOOLEAN_WORD_VALUES_SQL),
    (contracts.parse_integer_values, contracts.WHOLE_YEAR_VALUES_SQL),
    (contracts.key_rules, contracts.REPEATED_AND_BLANK_KEYS_SQL),
    (contracts.latest_run_scan, contracts.LATEST_RUN_ROWS_SQL),
    (contracts.gazetteer_level, contracts.REGION_LEVEL_ROWS_SQL),
]
TABLES = ("contract_snapshot", "psgc_gazetteer")


def normal(rows):
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, mid_dir, query, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid_dir}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, mid_dir).collect()]
    assert normal(got) == normal(expected)
