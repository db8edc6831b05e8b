"""Keeping the raw zone in step with deliveries, and the settings that tasks get for their storage."""

import os
import shutil

import pytest
from pyarrow import fs as arrow_fs

from returnrisk.sources import raw_zone, storage


def _deliver(folder, files):
    shutil.rmtree(folder, ignore_errors=True)
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)


def _files(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def _held(spark, raw):
    held = {}
    for row in raw_zone.landed_files(spark, raw).collect():
        with open(row["location"].removeprefix("file:"), "rb") as f:
            held[row["file_name"]] = f.read()
    return held


def test_zone_follows_the_deliveries(spark, scratch):
    source, raw = f"{scratch}/export", f"{scratch}/raw zone"
    first = {"p1/a b+c.csv": b"h\n1\r\n", "p1/same.csv": b"h\n\xff\n", "old.csv": b"h\n", "p2/deep/x.csv": b"h\n2\n"}
    second = {k: v for k, v in first.items() if k != "old.csv"} | {"p2/deep/x.csv": b"h\n3\n", "new.csv": b""}
    _deliver(source, first)
    changes = lambda: {r["file_name"]: r["change"] for r in raw_zone.sync_raw_zone(spark, source, raw).collect()}
    assert changes() == dict.fromkeys(first, "added")
    assert _held(spark, raw) == first
    landed = _files(f"{raw}/files")

    _deliver(source, second)
    expected = {"p1/a b+c.csv": "unchanged", "p1/same.csv": "unchanged", "old.csv": "removed", "p2/deep/x.csv": "changed", "new.csv": "added"}
    assert changes() == expected
    assert _held(spark, raw) == second
    now = _files(f"{raw}/files")
    assert {path: now[path] for path in landed} == landed
    lines = {(r["file_name"], r["line"]) for r in raw_zone.read_raw_lines(spark, raw).where("file_name like 'p%.csv'").collect()}
    assert {("p1/a b+c.csv", "1\r"), ("p2/deep/x.csv", "3")} <= lines

    before = _files(raw)
    assert set(changes().values()) == {"unchanged"}
    assert _files(raw) == before


def test_missing_source_changes_nothing(spark, scratch):
    _deliver(f"{scratch}/export", {"a.csv": b"h\n1\n"})
    raw_zone.sync_raw_zone(spark, f"{scratch}/export", f"{scratch}/raw")
    before = _files(f"{scratch}/raw")
    with pytest.raises(FileNotFoundError):
        raw_zone.sync_raw_zone(spark, f"{scratch}/elsewhere", f"{scratch}/raw")
    assert _files(f"{scratch}/raw") == before


def test_run_that_stops_leaves_the_earlier_delivery(spark, scratch, monkeypatch):
    source, raw = f"{scratch}/export", f"{scratch}/raw"
    _deliver(source, {"a.csv": b"h\n1\n"})
    raw_zone.sync_raw_zone(spark, source, raw)
    _deliver(source, {"a.csv": b"h\n2\n"})

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(raw_zone.fs, "replace_text_file", stop)
        with pytest.raises(KeyboardInterrupt):
            raw_zone.sync_raw_zone(spark, source, raw)
    assert _held(spark, raw) == {"a.csv": b"h\n1\n"}
    raw_zone.sync_raw_zone(spark, source, raw)
    assert _held(spark, raw) == {"a.csv": b"h\n2\n"}


def test_tasks_reach_the_store_of_the_session(spark):
    # Made-up credentials of a local store.
    given = {"access.key": "user", "secret.key": "made-up", "endpoint": "http://store:9000", "path.style.access": "true"}
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, value in given.items():
        conf.set(f"fs.s3a.{name}", value)
    try:
        settings = storage.storage_settings(spark)
        assert given.items() <= settings.items()
        arguments = storage.s3_arguments(given)
        assert arguments == {"access_key": "user", "secret_key": "made-up", "endpoint_override": "store:9000", "scheme": "http"}
        assert isinstance(arrow_fs.S3FileSystem(region="us-east-1", **arguments), arrow_fs.S3FileSystem)
    finally:
        for name in given:
            conf.unset(f"fs.s3a.{name}")
    assert storage.s3_arguments({}) == {"scheme": "https"}
