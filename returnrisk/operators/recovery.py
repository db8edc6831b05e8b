"""Missing sales values that the other values of a sale, or other sales of the product, determine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from returnrisk.operators.cleaning import dedupe
from returnrisk.session import cut_lineage

# Texts that all sales of a product normally share.
ITEM_TEXTS = ("item_code", "item_name", "category", "version")
MAX_COUNT = 2**31 - 1


def _only_missing(name: str, others: list[str]) -> Column:
    present = F.lit(True)
    for other in others:
        present = present & F.col(other).isNotNull()
    return F.col(name).isNull() & present


def _fill_counts(rows: DataFrame) -> DataFrame:
    """Kept items are the bought ones less the returned ones, whose sign says nothing."""
    kept, bought, returned = (F.col(c).cast("long") for c in ("final_quantity", "purchased_item_count", "refunded_item_count"))
    names = ["final_quantity", "purchased_item_count", "refunded_item_count"]
    values = [bought - F.abs(returned), kept + F.abs(returned), bought - kept]
    filled = {}
    for name, value in zip(names, values, strict=True):
        usable = _only_missing(name, [n for n in names if n != name]) & value.between(0, MAX_COUNT)
        filled[name] = F.when(usable, value.try_cast("int")).otherwise(F.col(name))
    return rows.withColumns(filled)


def _fill_sum(rows: DataFrame, total: str, parts: list[str]) -> DataFrame:
    """Fill the one missing amount of ``total`` = sum of ``parts``, rounded to cents."""
    filled = {total: sum((F.col(p) for p in parts[1:]), F.col(parts[0]))}
    for part in parts:
        filled[part] = F.col(total) - sum((F.col(p) for p in parts if p != part), F.lit(0.0))
    names = [total, *parts]
    return rows.withColumns(
        {n: F.when(_only_missing(n, [o for o in names if o != n]), F.round(v, 2)).otherwise(F.col(n)) for n, v in filled.items()}
    )


def _fill_amounts(rows: DataFrame) -> DataFrame:
    final = ("final_revenue", ["total_revenue", "price_reductions", "refunds"])
    rows = _fill_sum(rows, *final)
    rows = _fill_sum(rows, "overall_revenue", ["final_revenue", "sales_tax"])
    # The second equation may have given the total of the first.
    return _fill_sum(rows, *final)


def _most_frequent(counted: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The most frequent ``value`` of each ``key`` in rows counted by ``_n``; the smallest one of equals."""
    totals = counted.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("_n").alias("_n"))
    return totals.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_n"), value)).alias(name))


def recover_incomplete_sales(sales: DataFrame) -> DataFrame:
    """Each sale once, with missing values filled where others leave no choice.

    Counts and amounts follow from the other values of the sale. A missing
    item is the most frequent one of its item code, and missing item texts are
    the most frequent ones of the item. Present values never change; what
    nothing determines becomes null, NaN included. Complete sales are passed
    on as they are; only incomplete ones are joined with what products share.
    """
    empty_nan = {
        f.name: F.when(~F.isnan(f.name), F.col(f.name)) for f in sales.schema.fields if isinstance(f.dataType, DoubleType)
    }
    once = cut_lineage(_fill_amounts(_fill_counts(dedupe(sales).withColumns(empty_nan))))

    counted = cut_lineage(once.groupBy("item_id", *ITEM_TEXTS).agg(F.count("*").alias("_n")))
    items = _most_frequent(counted, "item_code", "item_id", "_item")
    with_item = lambda rows: rows.join(items, "item_code", "left").withColumn("item_id", F.coalesce("item_id", "_item")).drop("_item")
    nameless = F.col("item_id").isNull() & F.col("item_code").isNotNull()
    counted = counted.where(~nameless).unionByName(with_item(counted.where(nameless)))

    known = F.lit(True)
    for name in ("item_id", *ITEM_TEXTS):
        known = known & F.col(name).isNotNull()
    rows = once.where(~known)
    rows = rows.where(~nameless).unionByName(with_item(rows.where(nameless)))
    texts = F.inline(F.array(*[F.struct(F.lit(t).alias("_text"), F.col(t).alias("_value")) for t in ITEM_TEXTS]))
    totals = counted.where("item_id IS NOT NULL").select("item_id", "_n", texts).where("_value IS NOT NULL")
    totals = totals.groupBy("item_id", "_text", "_value").agg(F.sum("_n").alias("_n"))
    most = lambda t: F.min_by("_value", F.when(F.col("_text") == t, F.struct(-F.col("_n"), "_value"))).alias(f"_{t}")
    shared = totals.groupBy("item_id").agg(*[most(t) for t in ITEM_TEXTS])
    rows = rows.join(shared, "item_id", "left").withColumns({t: F.coalesce(t, f"_{t}") for t in ITEM_TEXTS})
    return once.where(known).unionByName(rows.select(*once.columns)).select(*sales.columns)
