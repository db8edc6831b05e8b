"""Days since which a product comes back more often than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import return_label

_WIDE = "decimal(38,0)"


def return_rate_jumps(sales: DataFrame) -> DataFrame:
    """For each item the day that best splits its sales into fewer returns before and more after.

    ``excess_returns`` are the returned lines from ``changed_on`` on beyond those
    that the item's overall share of returns would give. The day with the
    largest excess is chosen, the earliest one of equals; items that come back
    equally often all the time are left out. Lines are counted per item and day
    first, so a popular item costs one row for each day.
    """
    lines = sales.where(F.col("item_id").isNotNull()).select(
        "sale_id", "item_id", F.to_date("sold_at").alias("_day"), return_label().alias("_returned")
    )
    days = lines.distinct().groupBy("item_id", "_day").agg(F.count("*").alias("_n"), F.sum("_returned").alias("_r"))
    item = Window.partitionBy("item_id")
    earlier = item.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "item_id", "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("_r").over(earlier), F.lit(0)).alias("returned_before"),
        F.sum("_n").over(item).alias("_lines"), F.sum("_r").over(item).alias("_all_returned"),
    )
    after = split.withColumn("lines_after", F.col("_lines") - F.col("lines_before")).withColumn(
        "returned_after", F.col("_all_returned") - F.col("returned_before")
    )
    # The excess times the item's lines is a whole number, so equal fractions are ties.
    product = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    scaled = (product("returned_after", "_lines") - product("lines_after", "_all_returned")).cast(_WIDE)
    counts = ["lines_before", "returned_before", "lines_after", "returned_after"]
    best = F.min_by(F.struct("_day", *counts, "_lines", "_scaled"), F.struct(-F.col("_scaled"), "_day"))
    found = after.withColumn("_scaled", scaled).groupBy("item_id").agg(best.alias("_best")).where(F.col("_best._scaled") > 0)
    return found.select(
        "item_id", F.col("_best._day").alias("changed_on"), *[f"_best.{c}" for c in counts],
        (F.col("_best._scaled").cast("double") / F.col("_best._lines")).alias("excess_returns"),
    )
