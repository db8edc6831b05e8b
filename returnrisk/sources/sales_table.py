"""The stored sales table, by month of sale, which deliveries are merged into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.session import cut_lineage
from returnrisk.sources.parted_table import current_state, read_parts, replace_parts

KEY = "sale_id"
MONTH = "month"


def _month() -> Column:
    return F.coalesce(F.date_format("sold_at", "yyyy-MM"), F.lit("unknown"))


def read_sales(spark: SparkSession, table_uri: str) -> DataFrame:
    """All stored sales."""
    return read_parts(spark, table_uri, MONTH)


def merge_sales(delivered: DataFrame, table_uri: str) -> DataFrame:
    """Put each delivered row in place of the stored row of its sale, or add it.

    Returns ``sale_id``, ``sold_at`` and ``change`` (``added`` or ``updated``)
    of every row that made a difference. Copies of a row count once, and two
    different rows of one sale are an error. Only months with such a row are
    rewritten, and all of them take effect in one step: after a stop midway
    the table is as before, and a rerun does the whole merge. Finding the
    months reads just key and time of the stored sales.
    """
    spark = delivered.sparkSession
    delivered = cut_lineage(delivered.distinct())
    repeated = delivered.groupBy(KEY).agg(F.count("*").alias("_n")).where("_n > 1").head()
    if repeated is not None:
        raise ValueError(f"the delivery holds different rows of sale {repeated[KEY]}")
    change = F.lit("added")
    old_month = F.lit(None).cast("string")
    changed = delivered.select("*", change.alias("_change"), old_month.alias("_old"))
    if current_state(spark, table_uri):
        keys = delivered.select(KEY)
        held = read_sales(spark, table_uri).select(KEY, _month().alias(MONTH)).join(keys, KEY, "left_semi")
        months = [r[0] for r in held.select(MONTH).distinct().collect()]
        if months:
            stored = read_parts(spark, table_uri, MONTH, months).select(F.col(KEY), _month().alias("_old"), F.struct(*delivered.columns).alias("_stored"))
            joined = delivered.join(stored, KEY, "left")
            differs = F.col("_old").isNull() | ~F.struct(*delivered.columns).eqNullSafe(F.col("_stored"))
            change = F.when(F.col("_old").isNull(), "added").otherwise("updated")
            changed = joined.where(differs).select(*delivered.columns, change.alias("_change"), "_old")
    changed = cut_lineage(changed)
    touched = changed.select(F.explode(F.array_compact(F.array(_month(), "_old")))).distinct().collect()
    if touched:
        _rewrite(spark, changed.select(*delivered.columns), table_uri, [r[0] for r in touched])
    return changed.select(KEY, "sold_at", F.col("_change").alias("change"))


def _rewrite(spark: SparkSession, changed: DataFrame, table_uri: str, months: list[str]) -> None:
    rows = changed
    if set(months) & set(current_state(spark, table_uri).get("versions", {})):
        stored = read_parts(spark, table_uri, MONTH, months)
        rows = stored.join(changed.select(KEY), KEY, "left_anti").unionByName(changed)
    # Files of an even size, however the sales spread over the months.
    replace_parts(rows.withColumn(MONTH, _month()).hint("rebalance", F.col(MONTH)), table_uri, MONTH, months)
