"""Opening files inside tasks, with the storage settings of the session."""

from __future__ import annotations

import sys

from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Tasks get these functions by value, so no worker needs the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop's names (after fs.s3a.) for what a client of an S3-compatible store needs to know.
S3_SETTINGS = (
    "access.key", "secret.key", "session.token", "endpoint", "endpoint.region", "connection.ssl.enabled", "path.style.access",
)


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """The session's S3 settings that are set, to be sent along with tasks."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {name: conf.get(f"fs.s3a.{name}") for name in S3_SETTINGS}
    return {name: value for name, value in found.items() if value}


def s3_arguments(settings: dict[str, str]) -> dict[str, object]:
    """The arguments of an S3 client that reaches the same store as the session.

    Without keys the client looks for credentials in its surroundings.
    """
    endpoint = settings.get("endpoint", "")
    scheme, _, host = endpoint.rpartition("://")
    secure = scheme != "http" and settings.get("connection.ssl.enabled", "true").lower() != "false"
    arguments = {
        "access_key": settings.get("access.key"),
        "secret_key": settings.get("secret.key"),
        "session_token": settings.get("session.token"),
        "region": settings.get("endpoint.region"),
        "endpoint_override": host.rstrip("/") or None,
        "scheme": "https" if secure else "http",
        "force_virtual_addressing": bool(host) and settings.get("path.style.access", "false").lower() != "true",
    }
    return {name: value for name, value in arguments.items() if value not in (None, False)}


def open_storage(uri: str, settings: dict[str, str]) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a location and the path in it."""
    scheme, separator, path = uri.partition("://")
    if separator and scheme in ("s3", "s3a", "s3n"):
        return arrow_fs.S3FileSystem(**s3_arguments(settings)), path
    if separator and scheme != "file":
        # The path stays out of the URI: file names need no encoding then.
        host, _, inside = path.partition("/")
        store, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{host}/")
        return store, f"{root.rstrip('/')}/{inside}"
    return arrow_fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
