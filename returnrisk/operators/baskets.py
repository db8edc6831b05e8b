"""Products that are bought together and kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import return_label
from returnrisk.session import cut_lineage

# Recommended products for each product.
RECOMMENDED = 5
# A larger order is paired in several tasks, each taking this many of its items.
ORDER_ITEMS = 1_000


def kept_items(sales: DataFrame) -> DataFrame:
    """The items of each transaction that were kept: no row of the item there is a return.

    Repeated rows make no difference. Rows without transaction or item are left out.
    """
    named = sales.where(F.col("transaction_id").isNotNull() & F.col("item_id").isNotNull())
    returned = F.max(return_label()).alias("_returned")
    return named.groupBy("transaction_id", "item_id").agg(returned).where(F.col("_returned") == 0).drop("_returned")


def pair_counts(kept: DataFrame, order_items: int = ORDER_ITEMS) -> DataFrame:
    """In how many transactions two items occur together: ``_a`` < ``_b`` and ``orders``.

    ``kept`` has each item of a transaction once and is read several times. The
    items of a large order are dealt to several blocks, and each block meets
    all items of the order, so that the pairs of one order spread over tasks.
    """
    large = kept.groupBy("transaction_id").agg(F.count("*").alias("_n")).where(F.col("_n") > order_items)
    blocks = F.coalesce(F.ceil(F.col("_n") / order_items).cast("int"), F.lit(1))
    dealt = kept.join(large, "transaction_id", "left").withColumn("_blocks", blocks)
    one = dealt.select("transaction_id", F.pmod(F.xxhash64("item_id"), F.col("_blocks")).cast("int").alias("_block"), F.col("item_id").alias("_a"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
    other = dealt.select("transaction_id", all_blocks, F.col("item_id").alias("_b"))
    pairs = one.join(other, ["transaction_id", "_block"]).where(F.col("_a") < F.col("_b"))
    return pairs.groupBy("_a", "_b").agg(F.count("*").alias("orders"))


def kept_together(sales: DataFrame, recommended: int = RECOMMENDED, order_items: int = ORDER_ITEMS) -> DataFrame:
    """For each item the ``recommended`` others that were most often kept from the same transaction.

    Returns ``item_id``, ``rank`` from 1, ``recommended_item_id`` and
    ``orders``, the number of those transactions; equal numbers rank by
    ascending item.
    """
    counted = pair_counts(cut_lineage(kept_items(sales)), order_items)
    # Each pair is counted once and recommends both ways.
    way = lambda item, other: F.struct(F.col(item).alias("item_id"), F.col(other).alias("recommended_item_id"))
    both = counted.select(F.explode(F.array(way("_a", "_b"), way("_b", "_a"))).alias("_way"), "orders").select("_way.*", "orders")
    best = Window.partitionBy("item_id").orderBy(F.desc("orders"), "recommended_item_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= recommended)
    return ranked.select("item_id", "rank", "recommended_item_id", "orders")


def recommend_to_buyers(sales: DataFrame, suggestions: DataFrame, recommended: int = RECOMMENDED) -> DataFrame:
    """For each buyer the ``recommended`` new items that best go with what they bought and kept.

    ``suggestions`` is the result of :func:`kept_together`. An item's ``score``
    for a buyer adds up the orders of the suggestions that lead to it from items
    of which the buyer sent nothing back. Items that the buyer ever bought are
    left out, and equal scores rank by ascending item.
    """
    named = sales.where(F.col("buyer_id").isNotNull() & F.col("item_id").isNotNull())
    bought = named.groupBy("buyer_id", "item_id").agg(F.max(return_label()).alias("_returned"))
    offer = F.struct(F.col("recommended_item_id").alias("item"), F.col("orders").alias("score"))
    offers = suggestions.groupBy("item_id").agg(F.collect_list(offer).alias("_offers"))
    # A bought item takes part with no score, so that one aggregation both adds up and rules out.
    itself = F.array(F.struct(F.col("item_id").alias("item"), F.lit(None).cast("long").alias("score")))
    suggested = F.when(F.col("_returned") == 0, F.col("_offers"))
    rows = bought.join(offers, "item_id", "left").select("buyer_id", F.inline(F.concat(itself, F.coalesce(suggested, F.array()))))
    scores = rows.groupBy("buyer_id", "item").agg(F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("_bought"))
    best = Window.partitionBy("buyer_id").orderBy(F.desc("score"), "item")
    ranked = scores.where(F.col("_bought") == 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= recommended)
    return ranked.select("buyer_id", "rank", F.col("item").alias("recommended_item_id"), "score")
