"""Small Hadoop file-system helper.

The DataFrame API cannot test for a completion marker, list part files or
rename one file; these go through the Hadoop ``FileSystem`` of the session so
that any Hadoop-compatible URI (local, HDFS, object stores) works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, uri: str) -> bool:
    """True when the location exists. Permission errors are raised, not taken as absence."""
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def is_complete(spark: SparkSession, uri: str) -> bool:
    """True when the folder holds the completion marker that a finished write leaves."""
    return exists(spark, f"{uri.rstrip('/')}/{SUCCESS_MARKER}")


def list_files(spark: SparkSession, uri: str) -> list[str]:
    """Names of the plain files directly inside a folder."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isFile())


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the visible files and folders directly inside a folder."""
    fs, path = _fs_and_path(spark, uri)
    names = (s.getPath().getName() for s in fs.listStatus(path))
    return sorted(n for n in names if not n.startswith(("_", ".")))


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path) and fs.getFileStatus(path).isFile())


def qualified(spark: SparkSession, uri: str) -> str:
    """The fully qualified form of a location (with scheme)."""
    fs, path = _fs_and_path(spark, uri)
    return str(fs.makeQualified(path).toString())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, uri: str) -> None:
    """Remove a location recursively; only for folders the caller created in the same run."""
    fs, path = _fs_and_path(spark, uri)
    if fs.exists(path):
        fs.delete(path, True)


def read_text_file(spark: SparkSession, uri: str) -> str:
    fs, path = _fs_and_path(spark, uri)
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def replace_text_file(spark: SparkSession, uri: str, text: str) -> None:
    """Replace a small file in one step: readers see the old text or the new one."""
    written = f"{uri}.{uuid.uuid4().hex[:12]}"
    write_text_file(spark, written, text)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    source, target = (jvm.org.apache.hadoop.fs.Path(qualified(spark, x)) for x in (written, uri))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, target, options)


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()

