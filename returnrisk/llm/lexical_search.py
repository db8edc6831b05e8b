"""Ranked search for items among documents by the words they share."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnrisk.llm.frames import broadcast_if_small, ship_with_tasks, store

ship_with_tasks(__name__)

BEST = 50

# Items searched in one pass over the documents; more of them take several passes.
PASS_ITEMS = 5_000
# Scores held at once in a task: this many documents by this many items.
BLOCK_ROWS, BLOCK_ITEMS = 2048, 512
# Rows with whole bags that may be broadcast.
_FEW = 50_000

# Letters and digits form terms, as do all characters beyond ASCII; A to Z are lower-cased.
_IN_TERM = [chr(c).isalnum() or c >= 128 for c in range(256)]
TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and _IN_TERM[c] else c if c >= 128 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: list[bytes], text: str, doc_id: str) -> DataFrame:
    """The bag of each document: ``_id``, ``n`` terms in all, and the ``terms`` of the vocabulary with their ``counts``."""
    known = {term: i for i, term in enumerate(vocabulary)}
    size = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, sizes = [], [], []
            for body in batch.column("_text"):
                words = terms(body.as_py())
                ids = [known[w] for w in words if w in known]
                lengths.append(len(words))
                sizes.append(len(ids))
                found.append(np.array(ids, dtype=np.int64))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            cells, counts = np.unique(rows * size + np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(sizes) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (cells % size, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(lengths, pa.int64()), *lists], ["_id", "n", "terms", "counts"])

    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("_id", docs.schema[doc_id].dataType)])
    schema = schema.add("n", T.LongType()).add("terms", ints).add("counts", ints)
    return docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).mapInArrow(count, schema)


class Scorer:
    """Scores bags against all items and keeps the best of each item."""

    def __init__(self, wanted: list[list[int]], weights: np.ndarray, best: int) -> None:
        self.weights, self.best, self.items = weights, best, len(wanted)
        pairs = sorted((term, item) for item, row in enumerate(wanted) for term in row)
        self.asked = np.array([item for _, item in pairs], dtype=np.int64)
        self.first = np.searchsorted([term for term, _ in pairs], np.arange(len(weights) + 1))
        # The score that a further bag has to reach to be among the best of an item.
        self.needed = np.ones(self.items, dtype=np.int64)

    def score(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, m: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Item, bag and score of every bag that can be among an item's best; ``owner`` numbers the bags from 0."""
        count = count.astype(np.int64)
        gain = self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m[owner]))
        order = np.argsort(term, kind="stable")
        term, owner, gain = term[order], owner[order], gain[order]
        starts = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))[: len(term)]
        ends = np.append(starts[1:], len(term))
        for low in range(0, self.items, BLOCK_ITEMS):
            high = min(low + BLOCK_ITEMS, self.items)
            scores = np.zeros((high - low, len(m)), dtype=np.int64)
            for a, b in zip(starts, ends, strict=True):
                asked = self.asked[self.first[term[a]] : self.first[term[a] + 1]]
                for item in asked[np.searchsorted(asked, low) : np.searchsorted(asked, high)]:
                    scores[item - low, owner[a:b]] += gain[a:b]
            if len(m) >= self.best:
                reached = np.partition(scores, len(m) - self.best, axis=1)[:, len(m) - self.best]
                self.needed[low:high] = np.maximum(self.needed[low:high], reached)
            item, bag = np.nonzero(scores >= self.needed[low:high, None])
            yield item + low, bag, scores[item, bag]


def _best_documents(bags: DataFrame, wanted: list[list[int]], size: int, best: int) -> DataFrame:
    """The best documents (``item``, ``_id``, ``score``) of each item among stored bags; ``wanted`` lists the items' terms."""
    totals = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, length = totals[0], max(1, totals[1] or 0)
    weights = np.zeros(size, dtype=np.int64)
    for term, found in bags.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))

    # Documents with the same counts and length score alike, so each such class is scored once. Its
    # hash leads to the members; the counts themselves are compared as well.
    m = F.lit(50) + F.expr(f"50 * n * {documents}L div {length}L")
    bags = bags.where(F.size("terms") > 0).withColumn("m", m)
    bags = bags.withColumn("bag", F.xxhash64("m", "terms", "counts"))
    alike = ["bag", "m", "terms", "counts"]
    classes = store(bags.groupBy(*alike).agg(F.min("_id").alias("first")), "bag-classes")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(wanted, weights, best)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                sizes = batch.column("terms").value_lengths().to_numpy()
                flat = [batch.column(c).flatten().to_numpy() for c in ("terms", "counts")]
                owner = np.repeat(np.arange(len(sizes)), sizes)
                for item, bag, points in scorer.score(owner, *flat, batch.column("m").to_numpy()):
                    taken = [batch.column(c).take(pa.array(bag)) for c in ("bag", "m", "first")]
                    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(points), *taken], ["item", "score", "bag", "m", "first"])

    scored = T.StructType().add("item", T.LongType()).add("score", T.LongType())
    scored = T.StructType(scored.fields + [classes.schema[c] for c in ("bag", "m", "first")])
    # Each class has a member, so an item's best documents lie in as many of its best classes.
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("first"), "bag", "m")
    found = classes.select("bag", "m", "first", "terms", "counts").mapInArrow(score, scored)
    found = store(found.withColumn("_rank", F.row_number().over(by_class)).where(F.col("_rank") <= best).drop("_rank"), "best-classes")

    same = (F.col("c.bag") == F.col("f.bag")) & (F.col("c.m") == F.col("f.m")) & F.col("c.first").eqNullSafe(F.col("f.first"))
    chosen = classes.alias("c").join(F.broadcast(found.alias("f")) if found.count() <= _FEW else found.alias("f"), same)
    chosen = store(chosen.select("item", "score", *[F.col(f"c.{c}").alias(c) for c in alike]), "chosen-classes")
    wide = broadcast_if_small(chosen.select(*alike).distinct(), _FEW)
    # The members of a class, by ascending id; a class can hold most documents, so each task cuts its list first.
    by_id = Window.partitionBy(*alike).orderBy(F.asc_nulls_last("_id"))
    members = bags.join(wide, alike, "left_semi").select("_id", *alike).withColumn("_place", F.row_number().over(by_id))
    return members.where(F.col("_place") <= best).drop("_place").join(chosen, alike).select("item", "_id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text", best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores by the terms it shares with the item: rare terms count
    more, further occurrences of one term less and less, and long documents
    less. All scores are whole numbers above 0; equal ones rank by ascending
    id, null ids last. Null texts have no terms. Rows of ``items`` that share
    an id are one item with the terms of all; repeated documents rank one by
    one. Items are a stated set: the driver holds ``PASS_ITEMS`` of them at a
    time.
    """
    passes = max(1, -(-items.count() // PASS_ITEMS))
    turn = F.pmod(F.xxhash64(item_id), F.lit(passes))
    results = []
    for number in range(passes):
        asked: dict = {}
        for name, body in items.where(turn == number).select(item_id, item_text).collect():
            asked.setdefault(name, set()).update(terms(body))
        vocabulary = sorted(set().union(*asked.values()))
        places = {term: i for i, term in enumerate(vocabulary)}
        wanted = [[places[t] for t in row] for row in asked.values()]
        bags = store(count_terms(docs, vocabulary, text, doc_id), "bags")
        found = _best_documents(bags, wanted, len(vocabulary), best)
        schema = T.StructType().add("item", T.LongType()).add(T.StructField(item_id, items.schema[item_id].dataType))
        names = docs.sparkSession.createDataFrame(list(enumerate(asked)), schema)
        by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
        ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
        results.append(ranked.join(F.broadcast(names), "item").select(item_id, "rank", F.col("_id").alias(doc_id), "score"))
    return reduce(DataFrame.unionByName, results)
