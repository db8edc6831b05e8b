"""A stored table that is updated by key, its rows in buckets by a hash of the key.

An update rewrites only the buckets that it touches and switches to them in
one step (see :mod:`returnrisk.sources.parted_table`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.sources.parted_table import current_state, part_folders, read_parts, replace_parts

BUCKETS = 64
BUCKET = "bucket"


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, table_uri: str) -> DataFrame:
    """The table as its last update left it; a table that was never updated is an error."""
    return read_parts(spark, table_uri, BUCKET)


def merge_keyed(
    rows: DataFrame, table_uri: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> tuple[list[str], list[str]]:
    """Merge ``rows`` into the table; return the folders written and those that they replace.

    ``combine`` gets old and new rows and returns what stays, normally one row
    per ``key``. If it picks the same row however often it is offered, a
    repeated merge changes nothing. ``buckets`` counts for a new table: choose
    it so that a bucket fits a task.
    """
    spark = rows.sparkSession
    state = current_state(spark, table_uri)
    buckets = state.get("buckets", buckets)
    touched = [str(r[0]) for r in rows.select(_bucket_of(key, buckets)).distinct().collect()]
    if not touched:
        return [], []
    folders = part_folders(table_uri, state, BUCKET)
    replaced = [folders[n] for n in touched if n in folders]
    if replaced:
        rows = spark.read.parquet(*replaced).unionByName(rows)
    merged = combine(rows).withColumn(BUCKET, _bucket_of(key, buckets)).repartition(BUCKET)
    return replace_parts(merged, table_uri, BUCKET, touched, buckets=buckets), replaced


def remove_keys(keys: DataFrame, table_uri: str, key: str) -> list[str]:
    """Remove all rows of the given keys; return the folders that hold them still, which no reader uses any longer.

    Buckets without such a row are not touched.
    """
    spark = keys.sparkSession
    state = current_state(spark, table_uri)
    stored = read_keyed(spark, table_uri)
    bucket = _bucket_of(key, state["buckets"])
    touched = [str(r[0]) for r in stored.select(key).join(keys, key, "left_semi").select(bucket).distinct().collect()]
    if not touched:
        return []
    kept = read_parts(spark, table_uri, BUCKET, touched).join(keys, key, "left_anti")
    replace_parts(kept.withColumn(BUCKET, bucket).repartition(BUCKET), table_uri, BUCKET, touched)
    folders = part_folders(table_uri, state, BUCKET)
    return [folders[n] for n in touched]
