"""Approximate reports stay within their stated error of brute-force answers."""

from pyspark.sql import functions as F

from returnrisk.functions.columns import category_key
from returnrisk.operators import cleaning
from returnrisk.plans import sales_reports


def test_distinct_buyers_within_five_percent(spark, tables):
    est = {r["category_key"]: r["buyers_estimate"] for r in sales_reports.approx_distinct_buyers_by_category(spark, tables).collect()}
    sales = spark.read.parquet(f"{tables}/product_sales.parquet")
    exact = {
        r["k"]: r["n"]
        for r in sales.groupBy(category_key("category").alias("k")).agg(F.countDistinct("buyer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 1), (k, est[k], n)


def test_quantiles_are_group_values_near_their_rank(spark, tables):
    got = {r["category_key"]: r for r in sales_reports.approx_revenue_quantiles(spark, tables).collect()}
    cleaned = cleaning.drop_incomplete_rows(spark.read.parquet(f"{tables}/product_sales.parquet"))
    groups = {}
    for r in cleaned.select(category_key("category").alias("k"), "total_revenue").collect():
        groups.setdefault(r["k"], []).append(r["total_revenue"])
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (k, q)
