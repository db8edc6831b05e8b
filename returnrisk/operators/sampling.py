"""Repeatable train/test splits, folds and example rows.

Sides are decided by a hash of the row key, so a split needs no shuffle and
never depends on partitioning or row order (``randomSplit`` does).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import DEFAULT_SEED, split_hash

TEST = "test"
TRAIN = "train"


def test_side(key: str, seed: int = DEFAULT_SEED, test_percent: int = 20):
    """True for rows on the test side: ``split_hash(key) mod 100 < test_percent``."""
    return (split_hash(key, seed) % 100) < test_percent


def train_test_split(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, test_percent: int = 20
) -> DataFrame:
    """Append ``side`` ('test' or 'train'); rows sharing a key share a side."""
    return df.withColumn(
        "side", F.when(test_side(key, seed, test_percent), F.lit(TEST)).otherwise(F.lit(TRAIN))
    )


def split_sides(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, test_percent: int = 20
) -> tuple[DataFrame, DataFrame]:
    """The training and test sides as two filtered views of ``df``."""
    t = test_side(key, seed, test_percent)
    return df.where(~t), df.where(t)


def fold_of(key: str, folds: int = 5, seed: int = DEFAULT_SEED):
    """Fold number ``split_hash(key) mod folds`` as an int."""
    return (split_hash(key, seed) % folds).cast("int")


def _cut(counts: list[tuple[int, int]], need: int) -> tuple[int | None, int]:
    """Walk ordered (group, count) pairs; return the group holding the cut and what it still needs."""
    for group, n in counts:
        if need <= 0:
            return None, 0
        if n >= need:
            return group, need
        need -= n
    return None, need


def exact_test_keys(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, test_fraction: float = 0.2
) -> DataFrame:
    """One row per distinct key with ``side``; exactly ``ceil(test_fraction * n)`` keys are 'test'.

    Keys are ordered by ``(h mod 100, h, key)`` with ``h`` the split hash and
    the first ones go to the test side. Rather than ranking all keys (a
    single-partition window), the cut is found by narrowing histograms: counts
    per ``h mod 100``, then per high 16 bits of ``h`` inside the cut bucket,
    then per ``h`` inside that slice. Each histogram has at most 65,536 rows;
    only keys with the cut's exact hash value are ranked. The test side
    always contains the ``h mod 100 < 20`` side or is contained in it.
    """
    # The hash columns are computed before the distinct, so each narrowing
    # filter below runs in the scan stage, ahead of the shuffle: level two
    # shuffles about 1% of the keys, level three a few.
    keys = (
        df.select(F.col(key).alias("_k"))
        .where(F.col("_k").isNotNull())
        .withColumn("_h", split_hash("_k", seed))
        .withColumn("_b", (F.col("_h") % 100).cast("int"))
        .withColumn("_hi", F.shiftright("_h", 16))
        .distinct()
    )

    def histogram(frame: DataFrame, group: str) -> list[tuple[int, int]]:
        rows = frame.groupBy(group).agg(F.count(F.lit(1)).alias("n")).orderBy(group).collect()
        return [(r[group], r["n"]) for r in rows]

    level1 = histogram(keys, "_b")
    n = sum(c for _, c in level1)
    want = math.ceil(round(test_fraction * n, 9))
    b_cut, need = _cut(level1, want)
    if b_cut is None:
        test = F.lit(want >= n and n > 0)
    else:
        in_b = keys.where(F.col("_b") == b_cut)
        hi_cut, need = _cut(histogram(in_b, "_hi"), need)
        in_hi = in_b.where(F.col("_hi") == hi_cut)
        h_cut, need = _cut(histogram(in_hi, "_h"), need)
        # Keys sharing the cut's exact 32-bit hash are a handful; rank only them.
        tied = (
            in_hi.where(F.col("_h") == h_cut)
            .select("_k")
            .orderBy("_k")
            .limit(need)
            .collect()
        )
        tie = F.col("_k").isin([r["_k"] for r in tied]) if tied else F.lit(False)
        test = (
            (F.col("_b") < b_cut)
            | ((F.col("_b") == b_cut) & (F.col("_hi") < hi_cut))
            | ((F.col("_b") == b_cut) & (F.col("_hi") == hi_cut) & (F.col("_h") < h_cut))
            | tie
        )
    return keys.select(F.col("_k").alias(key), F.when(test, TEST).otherwise(TRAIN).alias("side"))


def first_rows_by_hash(
    df: DataFrame, key: str, columns: Sequence[str], n: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The first ``n`` distinct keys ordered by ``(split_hash(key), key)``, with ``position``.

    Rows sharing a key are copies and count once; rows without a key are left
    out. The keys are chosen first, among those with a small hash: only if
    these are fewer than ``n`` do all keys take part. The columns are then read
    for the chosen keys alone, so the table is never shuffled or sorted.
    """
    keys = df.select(split_hash(key, seed).alias("_h"), F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    for bound in (1 << 20, 1 << 32):
        chosen = [r["_k"] for r in keys.where(F.col("_h") < bound).distinct().orderBy("_h", "_k").limit(n).collect()]
        if len(chosen) == n:
            break
    rows = df.where(F.col(key).isin(chosen)) if chosen else df.limit(0)
    rows = rows.select(split_hash(key, seed).alias("_h"), F.col(key).alias("_k"), F.struct(*columns).alias("_row"))
    top = rows.groupBy("_h", "_k").agg(F.min("_row").alias("_row"))
    position = F.row_number().over(Window.orderBy("_h", "_k")).cast("int")
    return top.withColumn("position", position).select("position", *[F.col(f"_row.`{c}`").alias(c) for c in columns])
