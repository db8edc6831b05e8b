"""Mixing sources to target weights with a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm.frames import (
    ROW_KEY,
    SPACES,
    broadcast_if_small,
    find_range,
    hash_cell,
    running_total,
    store,
    with_row_key,
)

# Weights of the sources in name order, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix for each word there is, and the most often that a source may repeat.
MIX_SHARE = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 256

# Schedule points are multiples of the golden ratio modulo 1, in units of 2**-31.
# The multiplier is odd, so 2**31 points in a row are all different.
POINT_BITS = 31
GOLDEN_STEP = 1327217885

_DOCS_PER_CELL = 20_000
_SLOTS_PER_CELL = 1 << 16
# The mixed corpus is laid down in stretches of this many blocks, some megabytes of text each.
_SLOTS_PER_STRETCH = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(
    sized: DataFrame, source: str = "source", weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Words that the mix takes from each source: ``_source`` number, ``source_size``, ``target`` and ``_take``.

    The sources share ``mix_share`` times all words by weight. No source gives
    more than ``max_epochs`` times its size; what it can't give goes to the
    others by weight. That is one common level of words per weight, cut at
    each source's limit.
    """
    sizes = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))))
    rows = sizes.select(source, "source_size", number.alias("_source"), weight.alias("_weight"))
    rows = rows.withColumn("_limit", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    # Sources from the one that reaches its limit first; the level if exactly those before are full.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * mix_share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(rest))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    level = F.max(fits).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return rows.select(source, "_source", "source_size", target.alias("target"), F.round(target).cast("long").alias("_take"))


def lay_out(docs: DataFrame, targets: DataFrame, source: str, doc_id: str) -> DataFrame:
    """Shuffle each source's documents into one stream: adds ``_start``, the words before the document."""
    known = targets.withColumnRenamed(source, "_name")
    order = F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(9))
    joined = docs.join(known, F.col(source).eqNullSafe(F.col("_name"))).drop("_name").withColumn("_order", order)
    cells = 1 + docs.count() // _DOCS_PER_CELL
    joined = joined.withColumn("_cell", hash_cell("_order", cells))
    return running_total(joined, ["_source"], "_cell", ["_order", "size"], F.col("size"), "_start").drop("_cell", "_order")


def block_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The order of the mix: each ``slot`` takes block ``_block`` of source ``_source``.

    The points of a golden-ratio sequence fall into the sources' shares of the
    mix, so every stretch of the schedule holds the sources in nearly their
    target shares. A source's n-th slot takes its n-th block.
    """
    ends = F.sum("_take").over(Window.orderBy("_source"))
    total = F.sum("_take").over(Window.partitionBy())
    scale = lambda words: F.floor(words / total * (1 << POINT_BITS)).cast("long")
    shares = targets.where("_take > 0").select("_source", scale(ends - F.col("_take")).alias("_low"), scale(ends).alias("_high"))
    words = targets.agg(F.sum("_take")).first()[0] or 0
    slots = targets.sparkSession.range(-(-words // block_words)).withColumnRenamed("id", "slot")
    turn = F.pmod(F.col("slot"), F.lit(1 << POINT_BITS)) * F.lit(GOLDEN_STEP)
    points = slots.withColumn("_point", F.pmod(turn, F.lit(1 << POINT_BITS)))
    drawn = find_range(points, "_point", shares.where("_low < _high"), "_low", "_high", POINT_BITS - 10).drop("_point")
    drawn = drawn.withColumn("_cell", F.floor(F.col("slot") / _SLOTS_PER_CELL))
    return running_total(drawn, ["_source"], "_cell", ["slot"], F.lit(1), "_block").drop("_cell")


def find_slots(cut: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``_slot``, the place in the mix of each row's ``_block``; null without a block.

    Blocks that the schedule left over follow it.
    """
    placed = cut.join(schedule.withColumnRenamed("slot", "_slot"), ["_source", "_block"], "left")
    return placed.withColumn("_slot", F.coalesce("_slot", F.lit(1 << 48) + F.col("_block")))


def mix_documents(
    docs: DataFrame, source: str = "source", doc_id: str = "doc_id", block_words: int = BLOCK_WORDS, **shares
) -> DataFrame:
    """How many words of each document the mix takes, and where it first appears.

    ``docs`` has a ``size`` column (words). Each source's shuffled documents
    form a stream that is cut into blocks of ``block_words``; the schedule
    takes the blocks in turn and starts a stream again at its end, until the
    source's target is reached. Blocks that the schedule left over come last.
    Adds ``source_size``, ``target`` (of the source), ``taken`` and
    ``first_slot`` (null if nothing is taken). A null source is a source;
    empty documents are never taken; repeated rows are taken one by one.
    """
    targets = store(source_targets(docs, source, **shares), "targets")
    stream = lay_out(docs, broadcast_if_small(targets), source, doc_id)
    schedule = block_schedule(targets, block_words)

    # The stream runs once for each epoch; the target ends it.
    epochs = F.sequence(F.lit(0), F.ceil(F.col("_take") / F.col("source_size")).cast("int") - 1)
    turns = stream.withColumn("_epoch", F.explode_outer(F.when((F.col("size") > 0) & (F.col("_take") > 0), epochs)))
    low = F.col("_start") + F.col("_epoch") * F.col("source_size")
    turns = turns.withColumns({"_from": low, "_to": F.least(low + F.col("size"), F.col("_take"))})
    blocks = F.sequence(F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))
    cut = turns.withColumn("_block", F.explode_outer(F.when(F.col("_from") < F.col("_to"), blocks)))
    first, last = F.col("_block") * block_words, (F.col("_block") + 1) * block_words
    shared = F.least(F.col("_to"), last) - F.greatest(F.col("_from"), first)
    words = F.when(F.col("_block").isNotNull(), shared)
    return find_slots(cut, schedule).groupBy(*docs.columns, "source_size", "target", "_source", "_start").agg(
        F.coalesce(F.sum(words), F.lit(0)).alias("taken"), F.min("_slot").alias("first_slot")
    ).drop("_source", "_start")


def mixed_corpus(
    docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", block_words: int = BLOCK_WORDS, **shares
) -> DataFrame:
    """The mix as documents in the order of the schedule: each row as often as the mix begins it, columns unchanged.

    Sources with a target below their size lose whole documents from the end of
    their shuffled stream; others repeat documents, up to the number of epochs.
    A document comes whole where the schedule takes the block that it begins
    in. Each partition holds whole stretches of the schedule in order, so every
    file written from it mixes the sources in nearly their target shares.
    Documents without words are in no mix; repeated rows are taken one by one.
    """
    # The schedule is made from narrow rows; the texts join it at the end.
    keyed = docs.transform(with_row_key, docs.columns)
    sized = store(keyed.select(*ROW_KEY, source, doc_id, word_count(F.col(text)).alias("size")), "sizes")
    targets = store(source_targets(sized, source, **shares), "targets")
    stream = lay_out(sized, broadcast_if_small(targets), source, doc_id).where("size > 0 and _start < _take")
    turns = F.ceil((F.col("_take") - F.col("_start")) / F.col("source_size")).cast("int")
    begun = stream.withColumn("_epoch", F.explode(F.sequence(F.lit(0), turns - 1)))
    begun = begun.withColumn("_from", F.col("_start") + F.col("_epoch") * F.col("source_size"))
    begun = begun.withColumn("_block", F.floor(F.col("_from") / block_words))
    places = find_slots(begun, block_schedule(targets, block_words)).select(*ROW_KEY, "_slot", "_from")
    # Repeated rows have a place each, so one of them stands for all.
    placed = keyed.dropDuplicates(ROW_KEY).join(places, ROW_KEY)
    stretches = placed.repartition(F.floor(F.col("_slot") / _SLOTS_PER_STRETCH))
    return stretches.sortWithinPartitions("_slot", "_from").select(*docs.columns)
