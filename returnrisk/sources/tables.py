"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "product_sales"
CSV_LINES = "sales_csv_lines"
REQUESTS = "score_requests"
OUTCOMES = "request_outcomes"
SCORES = "scored_returns"
CATALOGUE = "item_catalogue"
CATEGORY_NAMES = "category_names"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(folder, name))
