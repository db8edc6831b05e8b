"""Helpers shared by the corpus operators: words, row identity, stored tables, running totals."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.session import work_dir
from returnrisk.sources.fs import delete

# A word is a run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"

# Columns that identify a row by its content; see with_row_key.
ROW_KEY = ["_row_a", "_row_b"]

# A side of at most this many narrow rows may be broadcast (tens of megabytes).
BROADCAST_ROWS = 500_000


def ship_with_tasks(module: str) -> None:
    """Send a module's functions to the Python workers by value, so that no worker needs the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_row_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a never-null 128-bit key over ``columns``.

    Joins back to the input use it instead of an id column, so null or repeated
    ids are harmless: rows that agree in all ``columns`` share one key and so
    one result.
    """
    # Nulls are skipped by the hash, so their places are hashed too.
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    values = [F.col(c) for c in columns]
    return df.withColumns(
        {ROW_KEY[0]: F.xxhash64(F.lit(1), gaps, *values), ROW_KEY[1]: F.xxhash64(F.lit(2), gaps, *values)}
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads files that every executor sees, so a
    lost executor costs no recomputation.
    """
    return _write(df, work_dir(df.sparkSession, label))


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``store``, but the files go when the block ends: for rows that only lead to another stored table."""
    path = work_dir(df.sparkSession, label)
    try:
        yield _write(df, path)
    finally:
        delete(df.sparkSession, path)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table if its counted rows allow it; else leave the join to Spark."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def running_total(
    df: DataFrame, group: Sequence[str], cell: str, order: Sequence[str], value: Column, into: str
) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group, as column ``into``.

    Rows are ordered by ``cell``, then by ``order``. Each cell is sorted on its
    own and the cells' sums give their offsets, so a group that holds most of
    all rows still spreads over many tasks. ``group`` and ``cell`` must not be
    null.
    """
    keys = [*group, cell]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    above = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(into, F.coalesce(F.sum(value).over(above), F.lit(0)))
    return local.join(offsets, keys).withColumn(into, F.col(into) + F.col("_offset")).drop("_offset")


def hash_cell(column: str, cells: int) -> Column:
    """Cut the range of an evenly spread 64-bit hash into ``cells`` equal cells, numbered in hash order."""
    lead = F.shiftright(F.col(column), 33) + F.lit(1 << 30)
    return F.shiftright(lead * F.lit(cells), 31)


def find_range(df: DataFrame, value: str, ranges: DataFrame, low: str, high: str, shift: int) -> DataFrame:
    """Join each row to the range with ``low`` <= ``value`` < ``high``; ranges must not overlap.

    An equi-join: both sides agree in ``value >> shift``, for which each range
    is repeated once per step it touches. ``ranges`` is a bounded table and is
    broadcast.
    """
    steps = F.sequence(F.shiftright(low, shift), F.shiftright(F.col(high) - 1, shift))
    stepped = ranges.withColumn("_step", F.explode(steps))
    inside = (F.col(value) >= F.col(low)) & (F.col(value) < F.col(high))
    placed = df.withColumn("_lead", F.shiftright(value, shift))
    return placed.join(F.broadcast(stepped), (F.col("_lead") == F.col("_step")) & inside).drop("_lead", "_step", low, high)
