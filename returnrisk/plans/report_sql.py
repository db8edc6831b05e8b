"""All SQL statements of the named reports, by report name."""

from __future__ import annotations

from returnrisk.plans.request_sql import REQUEST_SQL
from returnrisk.plans.sales_sql import SALES_SQL


def all_sql() -> dict[str, str]:
    return {**SALES_SQL, **REQUEST_SQL}
