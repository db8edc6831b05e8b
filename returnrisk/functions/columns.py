"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Default seed of the repeatable hash split.
DEFAULT_SEED = 42


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def return_label(refunded_item_count: str | Column = "refunded_item_count") -> Column:
    """1 when any item was refunded (count > 0), else 0; null, zero and negative give 0."""
    c = _col(refunded_item_count)
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def split_hash(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of MD5('<seed>:' || key).

    The key is rendered as a decimal string, so the value depends only on the
    key, never on partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def category_key(c: str | Column = "category") -> Column:
    """Category with outer white space trimmed and lower-cased; null stays null."""
    return F.lower(F.btrim(_col(c), F.lit(" \t\r\n\f\u000b")))


def is_missing(name: str, data_type: DataType) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from the day-time interval to the epoch, so no session time zone is
    applied (a cast to a zoned timestamp would shift around daylight-saving
    changes).
    """
    iv = _col(c).cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), iv).cast("long")
    hours = F.extract(F.lit("HOUR"), iv).cast("long")
    minutes = F.extract(F.lit("MINUTE"), iv).cast("long")
    micros = (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")
    return days * 86_400_000_000 + hours * 3_600_000_000 + minutes * 60_000_000 + micros
