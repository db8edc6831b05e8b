"""Cutting documents into shards of near-equal size at sampled splitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm.frames import find_range, running_total, store

SHARDS = 40
# Ranges between splitters for each shard; a shard misses its fair size by about one range at most.
RANGES_PER_SHARD = 32
# Expected number of sampled keys for each range.
SAMPLES_PER_RANGE = 16
# Ranges above this size are subdivided, whatever the total.
MAX_RANGE_BYTES = 256 << 20
# Bytes that a document takes besides its text.
OVERHEAD_BYTES = 16

_KEY_BITS = 62


def measure(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 16), ``text_crc32`` and the keys ``_key`` (of the text) and ``_tie``."""
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.shiftright(F.xxhash64(body), 64 - _KEY_BITS) + F.lit(1 << (_KEY_BITS - 1))
    return docs.withColumns(
        {
            "size": (F.octet_length(body) + OVERHEAD_BYTES).cast("long"),
            "text_crc32": F.crc32(body.cast("binary")),
            "_key": key,
            "_tie": F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(7)),
        }
    )


def _ranges(measured: DataFrame, total: int, count: int) -> DataFrame:
    """Up to ``count`` ranges of ``_key`` (``_low`` to ``_high``, exclusive) between size-weighted sample quantiles."""
    # A row is drawn with a chance in proportion to its size, decided by its own hash.
    chance = F.col("size") * F.lit(float(count * SAMPLES_PER_RANGE) / max(total, 1))
    drawn = measured.where((F.shiftright("_tie", 12) + F.lit(1 << 51)) / F.lit(float(1 << 52)) < chance)
    shares = [i / count for i in range(1, count)]
    quantiles = drawn.agg(F.percentile_approx("_key", shares, 20 * count).alias("_cuts"))
    cuts = quantiles.select(F.explode("_cuts").alias("_cut")).groupBy("_cut").count()
    # A key that fills several quantiles gets a range of its own.
    alone = F.when(F.col("count") > 1, F.array(F.col("_cut"), F.col("_cut") + 1)).otherwise(F.array("_cut"))
    lows = cuts.select(F.explode(alone).alias("_low")).union(measured.sparkSession.range(1).select("id")).distinct()
    after = F.lead("_low", 1, 1 << _KEY_BITS).over(Window.orderBy("_low"))
    return lows.select("_low", after.alias("_high"), F.col("_low").alias("_range"))


def place_in_shards(measured: DataFrame, rows: DataFrame | None = None, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    ``measured`` holds the columns that ``measure`` adds and is read several
    times; ``rows`` are the same rows with any further columns, by default
    ``measured`` itself. Rows are range-partitioned by text hash at splitters
    drawn from a size-weighted sample; ranges that turn out too large are
    subdivided, by text, or by document where one text fills a range by
    itself. Runs of ranges then make up shards of near-equal total ``size``.
    Equal texts share a shard unless they fill more than one range; rows that
    repeat id and text stay together. An empty table gives an empty result.
    """
    total = measured.agg(F.sum("size")).first()[0] or 0
    count = shards * RANGES_PER_SHARD
    fair = max(1, min(total // count, MAX_RANGE_BYTES))
    ranges = store(_ranges(measured, total, count), "ranges")
    shift = _KEY_BITS - 12
    sized = find_range(measured, "_key", ranges, "_low", "_high", shift).groupBy("_range").agg(F.sum("size").alias("_bytes"))
    parts = F.when(F.col("_bytes") > 2 * fair, F.ceil(F.col("_bytes") / fair)).otherwise(1)
    one_text = (F.col("_high") == F.col("_low") + 1).alias("_one_text")
    divided = store(ranges.join(sized, "_range").select("_low", "_high", "_range", parts.alias("_parts"), one_text), "parts")

    # Only a text that has a range of its own is divided by document; others stay whole.
    part = F.pmod(F.when(F.col("_one_text"), F.col("_tie")).otherwise(F.xxhash64("_key")), "_parts").alias("_part")
    locate = lambda df: find_range(df, "_key", divided, "_low", "_high", shift).select("*", part).drop("_parts", "_one_text")
    pieces = locate(measured).groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"))
    in_order = Window.orderBy("_range", "_part")
    middle = F.sum("_bytes").over(in_order) - F.col("_bytes") / 2
    plan = pieces.select(
        "_range", "_part",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        F.row_number().over(in_order).alias("_piece"),
    )
    plan = F.broadcast(store(plan, "shards"))
    placed = locate(measured if rows is None else rows).join(plan, ["_range", "_part"])
    numbered = running_total(placed, ["shard"], "_piece", ["_key", "_tie"], F.lit(1), "slot")
    return numbered.drop("_range", "_part", "_piece", "_key", "_tie")


def shard_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """The documents with ``shard``, ``slot``, ``size`` and ``text_crc32``.

    All other columns stay; columns of these names are replaced.
    """
    added = ["shard", "slot", "size", "text_crc32"]
    measured = measure(docs.select(F.struct("*").alias("_row"), text, doc_id), text, doc_id).drop(text, doc_id)
    narrow = store(measured.select("size", "_key", "_tie"), "measured")
    kept = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return place_in_shards(narrow, measured, shards).select(*kept, *added)
