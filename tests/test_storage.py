import os

import pytest

from returnrisk.sources import fs
from returnrisk.sources.parquet import export_single_file, materialize_if_absent, write_parquet


def test_overwrite_replaces_older_content(spark, scratch):
    target = f"{scratch}/t"
    write_parquet(spark.range(0, 100).withColumnRenamed("id", "old"), target)
    write_parquet(spark.range(0, 7), target)
    back = spark.read.parquet(target)
    assert back.columns == ["id"] and back.count() == 7
    parts = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert parts and all(".snappy." in f for f in parts)


def test_complete_stage_is_reused_and_half_written_rebuilt(spark, scratch):
    target = f"{scratch}/stage"
    first = materialize_if_absent(spark, target, lambda: spark.range(0, 10))
    assert first.count() == 10

    def fail():
        raise AssertionError("complete output must be reused")

    assert materialize_if_absent(spark, target, fail).count() == 10
    os.remove(f"{target}/_SUCCESS")  # as if the writer stopped midway
    assert materialize_if_absent(spark, target, lambda: spark.range(0, 3)).count() == 3
    assert materialize_if_absent(spark, target, lambda: spark.range(0, 5), force=True).count() == 5


def test_single_file_export(spark, scratch):
    df = spark.range(0, 1000).repartition(8)
    target = f"{scratch}/out/table.parquet"
    loc = export_single_file(df, target)
    assert os.path.isfile(loc)
    assert spark.read.parquet(loc).count() == 1000
    assert not [n for n in os.listdir(f"{scratch}/out") if "staging" in n]


def test_single_file_export_of_empty_table_keeps_schema(spark, scratch):
    df = spark.range(0, 10).where("id < 0")
    loc = export_single_file(df, f"{scratch}/empty.parquet")
    back = spark.read.parquet(loc)
    assert back.count() == 0 and back.columns == ["id"]


def test_completion_marker(spark, scratch):
    write_parquet(spark.range(1), f"{scratch}/x")
    assert fs.is_complete(spark, f"{scratch}/x")
    assert not fs.is_complete(spark, f"{scratch}/missing")


def test_single_file_export_never_replaces_a_file(spark, scratch):
    target = f"{scratch}/once.parquet"
    export_single_file(spark.range(3), target)
    with pytest.raises(FileExistsError):
        export_single_file(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_current_model_changes_in_one_step(spark, scratch):
    fs.replace_text_file(spark, f"{scratch}/current", "a")
    fs.replace_text_file(spark, f"{scratch}/current", "b")
    assert fs.read_text_file(spark, f"{scratch}/current") == "b"
    assert fs.list_names(spark, scratch) == ["current"]
