"""Every report with a SQL statement gives the same rows as DuckDB running it."""

import math
import os

import duckdb
import pytest

from returnrisk.plans import report_sql, request_model, sales_reports, score_reports

MODULES = [sales_reports, request_model, score_reports]


def _function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder_fixture", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(report_sql.all_sql()))
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = _function(name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    rel = _duck(folder).execute(report_sql.all_sql()[name])
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert df.columns == [c[0] for c in rel.description]
    assert got == expected
