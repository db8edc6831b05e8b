"""Finding benchmark passages in training documents with spaced-seed hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import ROW_KEY, broadcast_if_small, let, store, with_row_key

# Seeds hash the words under a 1 and ignore those under a 0, so a replaced word
# spoils only some of the seeds that cover it.
MASKS = ("1100101011", "1011010011")
SPAN = len(MASKS[0])

# Around a hit this many words are compared, and this share of them must agree.
OVERLAP_WORDS = 24
MIN_OVERLAP = 0.8

# Seed rows carry the passage around them, so fewer of them fit a broadcast.
_BROADCAST_SEEDS = 100_000


def _tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame) -> DataFrame:
    """Explode ``_tokens`` into every position ``_at`` and its ``seed`` under each mask."""
    placed = rows.where(F.size("_tokens") >= SPAN).withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.size("_tokens") - SPAN))
    )
    kept = lambda mask: [F.get("_tokens", F.col("_at") + i) for i, bit in enumerate(mask) if bit == "1"]
    return placed.withColumn("seed", F.explode(F.array(*[F.xxhash64(F.lit(n), *kept(m)) for n, m in enumerate(MASKS)])))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
    item_text: str = "text", min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """The benchmark items that occur in documents: columns ``keep`` of ``docs``, ``item_id`` and ``overlap``.

    Around each shared seed up to 24 words of both texts are compared in place;
    ``overlap`` is the best share of equal words and at least ``min_overlap``.
    Case and punctuation make no difference. Items under 10 words have no seed
    and are too short to tell from common phrases; null texts have none either.
    One row for each document and item; repeated document rows give one.
    """
    items = benchmark.select(F.col(item_id).alias("_item"), _tokens(F.col(item_text)).alias("_tokens"))
    width = F.least(F.size("_tokens"), F.lit(OVERLAP_WORDS))
    centred = F.col("_at") - (OVERLAP_WORDS - SPAN) // 2
    start = F.greatest(F.lit(0), F.least(centred, F.size("_tokens") - width))
    seeds = _seeds(items).select(
        "seed", "_item", (F.col("_at") - start).alias("_before"), F.slice("_tokens", start + 1, width).alias("_passage")
    )
    seeds = broadcast_if_small(store(seeds.distinct(), "seeds"), _BROADCAST_SEEDS)

    # The hits are found by position alone; the words around them are looked up afterwards, in documents
    # with hits only. So a join moves rows in proportion to the text, whether or not the seeds fit a broadcast.
    read = docs.select(*keep, text).transform(with_row_key, [text])
    places = _seeds(read.select(*ROW_KEY, _tokens(F.col(text)).alias("_tokens"))).select(*ROW_KEY, "_at", "seed")
    hit = F.struct("_item", (F.col("_at") - F.col("_before")).alias("place"), F.col("_passage").alias("passage"))
    hits = store(places.join(seeds, "seed").groupBy(*ROW_KEY).agg(F.collect_set(hit).alias("_hits")), "seed-hits")

    def compared(tokens: Column) -> Column:
        # Positions outside either text are null and never agree.
        agree = lambda h: F.filter(
            F.sequence(F.lit(0), F.size(h["passage"]) - 1), lambda i: F.get(tokens, h["place"] + i) == F.get(h["passage"], i)
        )
        return F.transform("_hits", lambda h: F.struct(h["_item"].alias(item_id), (F.size(agree(h)) / F.size(h["passage"])).alias("overlap")))

    found = read.join(hits, ROW_KEY).select(*keep, F.explode(let(_tokens(F.col(text)), compared)).alias("_found"))
    found = found.select(*keep, "_found.*").groupBy(*keep, item_id).agg(F.max("overlap").alias("overlap"))
    return found.where(F.col("overlap") >= min_overlap)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage; the columns stay as they are."""
    keyed = docs.transform(with_row_key, [text])
    leaks = store(find_leaks(keyed, benchmark, ROW_KEY, text).select(*ROW_KEY).distinct(), "leaks")
    return keyed.join(broadcast_if_small(leaks), ROW_KEY, "left_anti").select(*docs.columns)
