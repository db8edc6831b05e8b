"""Sales reports: return rates, trends, top items, buyers, skew and late data.

Reports over sales count each sale once: copies share a ``sale_id`` and are
identical, so one shuffle on the key (carrying only the columns the report
uses) removes them before the report's own small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import category_key, return_label
from returnrisk.operators.cleaning import dedupe

SALE_KEY = "sale_id"


def _once(sales: DataFrame, *cols: str) -> DataFrame:
    return dedupe(sales.select(SALE_KEY, *cols), [SALE_KEY])


def _returned():
    return return_label("refunded_item_count") == 1


def _positive_refunds():
    r = F.col("refunded_item_count")
    return F.coalesce(F.sum(F.when(r > 0, r).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _ratio(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def return_rate_by_category(sales: DataFrame) -> DataFrame:
    """Lines, returns and items per category, case and outer spaces merged."""
    rows = _once(sales, "category", "refunded_item_count", "purchased_item_count")
    return (
        rows.groupBy(category_key("category").alias("category_key"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_returned()).alias("returned_lines"),
            F.sum("purchased_item_count").cast("long").alias("items_purchased"),
            _positive_refunds().alias("items_refunded"),
        )
        .withColumn("return_rate", _ratio("returned_lines", "lines"))
    )


def refund_cost(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each returned sale once, with the catalogue's list price of the item and the cost of the items sent back.

    A sale whose item is not listed, or has no price, stays with both null.
    """
    price = F.when(~F.isnan("list_price"), F.col("list_price"))
    prices = catalogue.groupBy("item_id").agg(F.min(price).alias("list_price"))
    returned = _once(sales.where(_returned()), "item_id", "refunded_item_count")
    return returned.join(prices, "item_id", "left").select(
        SALE_KEY, "item_id", "refunded_item_count", "list_price",
        (F.col("list_price") * F.col("refunded_item_count")).alias("refund_cost"),
    )


def return_rate_by_version(sales: DataFrame, min_lines: int = 100) -> DataFrame:
    """Return rate per exact version, ranked among versions with at least ``min_lines`` lines.

    The rank window runs over the aggregated versions only (one row each).
    """
    rows = _once(sales, "version", "refunded_item_count")
    agg = (
        rows.groupBy("version")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(_returned()).alias("returned_lines"))
        .withColumn("return_rate", _ratio("returned_lines", "lines"))
    )
    eligible = F.col("version").isNotNull() & (F.col("lines") >= min_lines)
    w = Window.partitionBy(eligible).orderBy(F.desc("return_rate"), F.asc("version"))
    return agg.withColumn(
        "rank", F.when(eligible, F.rank().over(w)).cast("int")
    ).select("version", "lines", "returned_lines", "return_rate", "rank")


def monthly_return_trend(sales: DataFrame) -> DataFrame:
    """Lines, returns, gross and refunded amounts per calendar month of sale."""
    rows = _once(sales, "sold_at", "refunded_item_count", "total_revenue", "refunds")
    refunds = F.col("refunds")
    return (
        rows.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_returned()).alias("returned_lines"),
            F.sum("total_revenue").alias("gross"),
            (-F.sum(F.when(~F.isnan(refunds), refunds))).alias("refunded_amount"),
        )
        .withColumn("return_rate", _ratio("returned_lines", "lines"))
    )


def top_returned_items(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with most items sent back; a distributed top-k, then ranks 1..n."""
    rows = _once(sales, "item_id", "refunded_item_count").where(F.col("item_id").isNotNull())
    top = (
        rows.groupBy("item_id")
        .agg(_positive_refunds().alias("items_refunded"), F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("items_refunded"), F.asc("item_id"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("items_refunded"), F.asc("item_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "items_refunded", "lines")


def buyer_return_profile(sales: DataFrame) -> DataFrame:
    """Per buyer: lines, returns, items bought and sent back, distinct transactions.

    Partial aggregation absorbs a hot buyer; the distinct-transaction count
    is planned by Spark as a two-step aggregate keyed by (buyer, transaction).
    """
    rows = _once(
        sales, "buyer_id", "refunded_item_count", "purchased_item_count", "transaction_id"
    ).where(F.col("buyer_id").isNotNull())
    return (
        rows.groupBy("buyer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_returned()).alias("returned_lines"),
            F.sum("purchased_item_count").cast("long").alias("items_purchased"),
            _positive_refunds().alias("items_refunded"),
            F.count_distinct("transaction_id").alias("transactions"),
        )
        .withColumn("return_rate", _ratio("returned_lines", "lines"))
    )


def item_sales_share(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with most lines (null item last on ties) and their share of all lines."""
    rows = _once(sales, "item_id")
    total = rows.select(F.count(F.lit(1))).scalar()
    top = (
        rows.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.asc_nulls_last("item_id"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("lines"), F.asc_nulls_last("item_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_id",
        "lines",
        (F.col("lines").cast("double") / total).alias("share"),
    )


def late_arrivals_by_month(sales: DataFrame) -> DataFrame:
    """Per sale month: lines, lines loaded after the month ended, largest whole-day delay."""
    rows = _once(sales, "sold_at", "loaded_at")
    month = F.trunc(F.to_date("sold_at"), "month")
    next_month = F.add_months(month, 1).cast("timestamp_ntz")
    delay_days = F.extract(F.lit("DAY"), F.col("loaded_at") - F.col("sold_at"))
    return (
        rows.select(
            month.alias("month"),
            (F.col("loaded_at") >= next_month).alias("_late"),
            delay_days.alias("_delay"),
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("_late").alias("late_lines"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def refund_sign_audit(sales: DataFrame) -> DataFrame:
    """Rows per sign class of the refunded item count, and how many show refunded money."""
    r = F.col("refunded_item_count")
    sign = (
        F.when(r.isNull(), "null").when(r > 0, "positive").when(r == 0, "zero").otherwise("negative")
    )
    return sales.groupBy(sign.alias("sign")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("refunds") < 0).alias("refunds_negative_rows"),
    )


def class_balance(labelled: DataFrame, label: str = "y") -> DataFrame:
    """Rows and share per label value present."""
    total = labelled.select(F.count(F.lit(1))).scalar()
    return (
        labelled.groupBy(F.col(label).cast("int").alias(label))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows").cast("double") / total)
    )


def approx_distinct_buyers_by_category(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per category key (about 1% error)."""
    return sales.groupBy(category_key("category").alias("category_key")).agg(
        F.approx_count_distinct("buyer_id", rsd).cast("long").alias("buyers_estimate")
    )


def approx_revenue_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category key.

    Greenwald-Khanna sketches merged across partitions; rank error is at most
    ``1/accuracy`` of the group size, and every value is a real revenue.
    """
    q = F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        cleaned.groupBy(category_key("category").alias("category_key"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category_key",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def buyer_return_segments(sales: DataFrame) -> DataFrame:
    """Buyers banded by how many lines they bought (1, 2-4, 5-19, 20+), with each band's return rate.

    Two aggregations: per buyer (partial aggregation absorbs a hot buyer),
    then per band over one row per buyer. ``share_of_returns`` is the band's
    part of all returned lines.
    """
    rows = _once(sales, "buyer_id", "refunded_item_count").where(F.col("buyer_id").isNotNull())
    per_buyer = rows.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(_returned()).alias("returned_lines")
    )
    band = (
        F.when(F.col("lines") == 1, "1")
        .when(F.col("lines") <= 4, "2-4")
        .when(F.col("lines") <= 19, "5-19")
        .otherwise("20+")
    )
    total_returned = per_buyer.select(F.sum("returned_lines")).scalar()
    return (
        per_buyer.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("lines").cast("long").alias("lines"),
            F.sum("returned_lines").cast("long").alias("returned_lines"),
        )
        .withColumn("return_rate", _ratio("returned_lines", "lines"))
        .withColumn("share_of_returns", F.try_divide(F.col("returned_lines").cast("double"), total_returned.cast("double")))
    )
