"""A raw zone that follows the folder where exports are delivered.

Layout::

    <raw>/files/<run>/...     files that a run landed, under their own names
    <raw>/listings/<run>/     which files the zone held after that run (Parquet)
    <raw>/current             names the listing that is valid now

Landed files never change. A run lands new and changed files and then switches
to a new listing in one step, so readers see one whole delivery, and a run that
stops halfway leaves the earlier one in place. Files that no listing needs any
longer are left for the store's own expiry rules.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.session import cut_lineage
from returnrisk.sources import fs
from returnrisk.sources.storage import open_storage, storage_settings

LISTING = "file_name string, location string, digest string"
FILES_PER_TASK = 8


def decoded_path(path: Column) -> Column:
    """A file's path as it is; Spark gives it URL-encoded, but for the plus sign."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def name_within(path: Column, folder: str, below: str = "") -> Column:
    """The name of a file relative to a qualified folder, or to what matches ``below`` in it."""
    scheme, _, rest = folder.rstrip("/").partition(":/")
    # The number of slashes after a scheme varies.
    return F.regexp_replace(path, f"^{re.escape(scheme)}:/+{re.escape(rest.lstrip('/'))}/+{below}", "")


def list_source(spark: SparkSession, source_uri: str) -> DataFrame:
    """The files below a folder: ``file_name`` relative to it and full ``source``; hidden files are left out."""
    if not fs.exists(spark, source_uri):
        raise FileNotFoundError(f"source {source_uri} does not exist")
    # The index of the folder knows empty files too, which a scan would leave out.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_uri).inputFiles()
    files = spark.createDataFrame([(path,) for path in found], "source string")
    source = decoded_path(F.col("source"))
    return files.select(name_within(source, fs.qualified(spark, source_uri)).alias("file_name"), source.alias("source"))


def transfer_files(files: DataFrame, files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Read each ``source`` on the executors and add the SHA-256 ``digest`` of its content.

    Where ``target`` is not null, the file is copied there byte for byte. A
    repeated task writes the same target again.
    """
    settings = storage_settings(files.sparkSession)

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        from contextlib import ExitStack

        for batch in batches:
            digests = []
            for source, target in zip(batch["source"], batch["target"], strict=True):
                digest = hashlib.sha256()
                with ExitStack() as opened:
                    store, path = open_storage(source, settings)
                    reader = opened.enter_context(store.open_input_stream(path, compression=None))
                    writer = None
                    if target is not None:
                        store, path = open_storage(target, settings)
                        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                        writer = opened.enter_context(store.open_output_stream(path, compression=None))
                    while chunk := reader.read(8 << 20):
                        digest.update(chunk)
                        if writer is not None:
                            writer.write(chunk)
                digests.append(digest.hexdigest())
            yield batch.assign(digest=digests)

    tasks = max(1, -(-files.count() // files_per_task))
    schema = files.select("file_name", "source", "target", F.lit("").alias("digest")).schema
    return files.select("file_name", "source", "target").repartition(tasks).mapInPandas(transfer, schema)


def first_lines(files: DataFrame, files_per_task: int = 64) -> DataFrame:
    """Add the ``first_line`` of each ``source``, without its line end; no more of a file is read than it takes."""
    settings = storage_settings(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for source in batch["source"]:
                store, path = open_storage(source, settings)
                start = b""
                with store.open_input_stream(path, compression=None) as reader:
                    while b"\n" not in start and (more := reader.read(64 << 10)):
                        start += more
                lines.append(start.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8"))
            yield batch.assign(first_line=lines)

    tasks = max(1, -(-files.count() // files_per_task))
    return files.repartition(tasks).mapInPandas(read, files.select("*", F.lit("").alias("first_line")).schema)


def landed_files(spark: SparkSession, raw_uri: str) -> DataFrame:
    """What the raw zone holds: ``file_name``, ``location`` and ``digest``; nothing before the first run."""
    current = f"{raw_uri.rstrip('/')}/current"
    if not fs.exists(spark, current):
        return spark.createDataFrame([], LISTING)
    return spark.read.schema(LISTING).parquet(fs.read_text_file(spark, current))


def sync_raw_zone(spark: SparkSession, source_uri: str, raw_uri: str) -> DataFrame:
    """Make the raw zone hold exactly the files below ``source_uri``; return ``file_name`` and ``change``.

    Files are compared by content: ``added`` and ``changed`` ones are landed,
    ``unchanged`` ones are not touched and ``removed`` ones leave the listing.
    Without a change nothing is written to the zone. A missing source is an
    error and changes nothing.
    """
    raw = raw_uri.rstrip("/")
    source = list_source(spark, source_uri).withColumn("target", F.lit(None).cast("string"))
    delivered = transfer_files(source).drop("target")
    held = landed_files(spark, raw_uri).select("file_name", "location", F.col("digest").alias("held"))
    change = (
        F.when(F.col("held").isNull(), "added")
        .when(F.col("digest").isNull(), "removed")
        .when(F.col("digest") == F.col("held"), "unchanged")
        .otherwise("changed")
    )
    # Decided once: a task that is repeated after a copy must not find its file unchanged.
    plan = cut_lineage(delivered.join(held, "file_name", "full").withColumn("change", change))
    changes = plan.select("file_name", "change")
    if plan.where(F.col("change") != "unchanged").isEmpty():
        return changes

    run = uuid.uuid4().hex[:12]
    folder = f"{fs.qualified(spark, raw)}/files/{run}/"
    wanted = plan.where(F.col("change").isin("added", "changed"))
    landed = transfer_files(wanted.withColumn("target", F.concat(F.lit(folder), "file_name")))
    landed = cut_lineage(landed.select("file_name", F.col("target").alias("location"), F.col("digest").alias("copied")))
    moved = landed.join(wanted.select("file_name", "digest"), "file_name").where("copied != digest")
    if not moved.isEmpty():
        raise RuntimeError(f"{moved.first()['file_name']} changed while it was landed")

    kept = plan.where(F.col("change") == "unchanged").select("file_name", "location", "digest")
    listing = f"{raw}/listings/{run}"
    kept.unionByName(landed.withColumnRenamed("copied", "digest")).coalesce(1).write.parquet(listing)
    fs.replace_text_file(spark, f"{raw}/current", listing)
    return changes


def read_raw_lines(spark: SparkSession, raw_uri: str) -> DataFrame:
    """All lines of the files that the raw zone holds: ``file_name`` and ``line``, without the line feed only."""
    locations = [row["location"] for row in landed_files(spark, raw_uri).collect()]
    if not locations:
        return spark.createDataFrame([], "file_name string, line string")
    lines = spark.read.option("lineSep", "\n").text(locations)
    name = name_within(decoded_path(F.col("_metadata.file_path")), fs.qualified(spark, raw_uri), "files/[^/]+/")
    return lines.select(name.alias("file_name"), F.col("value").alias("line"))
