"""Parquet sinks: parallel overwrite, single-file export and resumable stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from returnrisk.sources import fs


def write_parquet(df: DataFrame, uri: str, partition_by: Sequence[str] | None = None) -> str:
    """Write Snappy Parquet in parallel, replacing whatever the location held.

    The write is one task per partition of ``df``; nothing is coalesced, so
    upstream work keeps its parallelism. Spark leaves ``_SUCCESS`` when done.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def export_single_file(df: DataFrame, target_file: str, staging: str | None = None) -> str:
    """Publish ``df`` as exactly one Parquet file at ``target_file`` and return it.

    Meant for small exports: the upstream plan stays parallel and only the last
    step is one task (``repartition(1)``, not ``coalesce(1)``). An empty input
    still yields one file with the schema. No data file produced is an error,
    and so is an existing target: publish each export under a new name.
    """
    spark = df.sparkSession
    if fs.exists(spark, target_file):
        raise FileExistsError(f"{target_file} already exists")
    staging = staging or f"{target_file.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.mode("overwrite").option("compression", "snappy").parquet(staging)
    parts = [n for n in fs.list_files(spark, staging) if n.endswith(".parquet")]
    if not parts:
        raise FileNotFoundError(f"the export to {staging} produced no Parquet data file")
    if len(parts) > 1:
        raise RuntimeError(f"the export to {staging} produced {len(parts)} files, expected one")
    fs.rename(spark, f"{staging}/{parts[0]}", target_file)
    # The staging folder was created above, in this call.
    fs.delete(spark, staging)
    return target_file


def materialize_if_absent(
    spark: SparkSession,
    uri: str,
    build: Callable[[], DataFrame],
    force: bool = False,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Reuse the stored output of a stage when it is complete, else build and store it.

    Complete means the folder holds the completion marker of a finished write.
    A folder with files but no marker (a stopped run) is rebuilt from scratch;
    ``force`` always rebuilds. ``build`` is only called when needed, so eager
    work inside it (such as model fits) is skipped for finished stages.
    File-system errors such as missing permissions propagate.
    """
    if force or not fs.is_complete(spark, uri):
        write_parquet(build(), uri, partition_by)
    return spark.read.parquet(uri)
