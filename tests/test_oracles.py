"""Every job with a reference statement matches DuckDB on the given tables."""

from __future__ import annotations

import duckdb
import pytest

from panelkit.plans import research
from panelkit.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

TABLES = ("bars", "member_pages", "price_requests", "strategy_specs")
ORACLES = oracle_queries()


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, folder, name):
    job = getattr(research, name)
    actual = job(spark, folder).toPandas()
    expected = _duck(folder).execute(ORACLES[name]).fetchdf()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected)
