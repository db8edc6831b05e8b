"""Row cleaning: missing values, quarantine, copies and null profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from returnrisk.functions.columns import is_missing


def _missing_flags(df: DataFrame) -> list[tuple[str, Column]]:
    return [(f.name, is_missing(f.name, f.dataType)) for f in df.schema.fields]


def any_missing(df: DataFrame) -> Column:
    """True when any column of the row is null, or NaN in a floating-point column."""
    flags = [flag for _, flag in _missing_flags(df)]
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column and no NaN in any double column.

    Every column counts, including ones that never become features. Strings
    count as present whatever they hold. Repeated rows stay repeated. This is
    one filter in the scan's code-generated stage; no shuffle.
    """
    return df.where(~any_missing(df))


def quarantine_incomplete_rows(df: DataFrame, keys: Sequence[str] = ("sale_id",)) -> DataFrame:
    """The rows ``drop_incomplete_rows`` removes, with the names of their missing columns.

    ``missing_columns`` lists the null or NaN columns in table order and
    ``n_missing`` is its length. Together with the kept rows this partitions
    the input.
    """
    flags = _missing_flags(df)
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    missing = F.filter(names, lambda x: x.isNotNull())
    return (
        df.where(any_missing(df))
        .select(*[F.col(k) for k in keys], missing.alias("missing_columns"))
        .withColumn("n_missing", F.size("missing_columns").cast("int"))
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs and rows whose only missing value is in it.

    One aggregation pass over the table with partial aggregation; the
    one-row result is unpivoted into one row per column.
    """
    flags = _missing_flags(df)
    n_missing = reduce(lambda a, b: a + b, [flag.cast("int") for _, flag in flags], F.lit(0))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        nan_count = (
            F.count_if(F.isnan(c))
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.lit(0).cast("long")
        )
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            nan_count.alias(f"x{i}"),
            F.count_if(flags[i][1] & (n_missing == 1)).alias(f"o{i}"),
        ]
    stack_args = [F.lit(len(flags))]
    for i, f in enumerate(df.schema.fields):
        stack_args += [F.lit(f.name), F.col(f"n{i}"), F.col(f"x{i}"), F.col(f"o{i}")]
    return (
        df.agg(*aggs)
        .select("rows", F.stack(*stack_args))
        .toDF("rows", "column_name", "nulls", "nans", "rows_only_missing_here")
        .select(
            F.col("column_name").cast("string"),
            F.col("rows").cast("long"),
            F.col("nulls").cast("long"),
            F.col("nans").cast("long"),
            F.col("rows_only_missing_here").cast("long"),
        )
    )


def dedupe(df: DataFrame, keys: Sequence[str] = ("sale_id",), identical_copies: bool = True) -> DataFrame:
    """One row per key.

    When rows sharing a key are exact copies (the export's promise), this is
    ``distinct()`` on the columns the caller kept: a hash aggregate on the
    pruned columns with map-side partial deduplication and no sort. Otherwise
    the first row per key is kept with ``dropDuplicates``. Either way it is one
    shuffle on the remaining columns.
    """
    if identical_copies:
        return df.distinct()
    return df.dropDuplicates(list(keys))


def duplicate_keys(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Keys that occur more than once, with their number of rows as ``copies``.

    Partial aggregation counts before the shuffle, so a hot key costs one row
    per map task.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
