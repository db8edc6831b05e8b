"""Stored tables in parts, some of which can be replaced in one step.

An update writes the parts that it touches to a new version and then switches
to them, so readers see the table before or after an update, never in between.
Layout::

    <table>/<version>/<column>=<part>/   the rows of a part, as that update left them
    <table>/current                      names the version of every part

Replaced versions stay until the store's expiry rules or their writer remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from returnrisk.sources import fs


def current_state(spark: SparkSession, table_uri: str) -> dict:
    """The version of every part and the table's settings; empty for a table that was never written."""
    pointer = f"{table_uri.rstrip('/')}/current"
    return json.loads(fs.read_text_file(spark, pointer)) if fs.exists(spark, pointer) else {}


def part_folders(table_uri: str, state: dict, column: str) -> dict[str, str]:
    """Where the rows of each part are."""
    root = table_uri.rstrip("/")
    return {part: f"{root}/{version}/{column}={part}" for part, version in state.get("versions", {}).items()}


def read_parts(spark: SparkSession, table_uri: str, column: str, parts: Iterable[str] | None = None) -> DataFrame:
    """The table, or some parts of it, without the column that names them."""
    folders = part_folders(table_uri, current_state(spark, table_uri), column)
    wanted = list(folders.values()) if parts is None else [folders[p] for p in parts if p in folders]
    if not wanted:
        raise FileNotFoundError(f"{table_uri} holds no such part")
    return spark.read.parquet(*wanted)


def replace_parts(rows: DataFrame, table_uri: str, column: str, parts: Iterable[str], **settings: object) -> list[str]:
    """Make ``rows`` the content of ``parts``; return the folders written.

    ``column`` of ``rows`` names their part. A part without rows stays in the
    table, empty. Dealing the rows to tasks is left to the caller.
    """
    spark = rows.sparkSession
    state = current_state(spark, table_uri)
    version = uuid.uuid4().hex[:12]
    root = f"{table_uri.rstrip('/')}/{version}"
    rows.write.partitionBy(column).parquet(root)
    written = part_folders(table_uri, {"versions": dict.fromkeys(map(str, parts), version)}, column)
    filled = set(fs.list_names(spark, root))
    for folder in written.values():
        if folder.rsplit("/", 1)[1] not in filled:
            spark.createDataFrame([], rows.drop(column).schema).write.parquet(folder)
    versions = state.get("versions", {}) | dict.fromkeys(written, version)
    fs.replace_text_file(spark, f"{table_uri.rstrip('/')}/current", json.dumps({**state, **settings, "versions": versions}))
    return list(written.values())
