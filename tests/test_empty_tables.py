"""Every report with a SQL statement also works on empty tables (same schema, no rows)."""

import os

import pytest

from returnrisk.plans import report_sql
from tests.test_reports_against_sql import _function

TABLES = ["product_sales", "sales_csv_lines", "score_requests", "request_outcomes", "scored_returns", "item_catalogue", "category_names"]


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


@pytest.mark.parametrize("name", sorted(report_sql.all_sql()))
def test_report_on_empty_tables(spark, empty_tables, name):
    df = _function(name)(spark, empty_tables)
    rows = df.collect()
    if name == "column_null_profile":
        assert len(rows) == 19 and all(r["rows"] == 0 for r in rows)
    else:
        assert rows == []
