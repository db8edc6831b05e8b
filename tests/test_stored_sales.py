"""Merging deliveries into the stored sales, erasing customers, and exports with changed headers."""

import os

import pytest

from returnrisk.operators.erasure import erase_customers
from returnrisk.plans import jobs
from returnrisk.sources import csv_files, parted_table, sales_table
from returnrisk.sources.keyed_table import merge_keyed, read_keyed, remove_keys



def _sales(spark, *rows):
    return spark.sql(
        "SELECT * FROM VALUES "
        + ", ".join(f"({i}L, timestamp_ntz'{day} 10:00:00', {back}, {paid}D)" for i, day, back, paid in rows)
        + " AS t(sale_id, sold_at, refunded_item_count, total_revenue)"
    )


def _stored(spark, uri):
    return sorted((r["sale_id"], str(r["sold_at"])[:10], r["refunded_item_count"]) for r in sales_table.read_sales(spark, uri).collect())


def _changes(found):
    return sorted((r["sale_id"], r["change"]) for r in found.collect())


def test_merge_replaces_and_adds_in_touched_months_only(spark, scratch):
    uri = f"{scratch}/sales"
    first = _sales(spark, (1, "2025-01-05", 0, 1.0), (2, "2025-02-05", 0, 2.0), (3, "2025-03-05", "null", "double('nan')"))
    assert _changes(sales_table.merge_sales(first.union(first), uri)) == [(1, "added"), (2, "added"), (3, "added")]
    before = parted_table.current_state(spark, uri)["versions"]
    # Sale 2 comes back, 3 is as it was (null and NaN included), 4 is late.
    second = _sales(spark, (2, "2025-02-05", 1, 2.0), (3, "2025-03-05", "null", "double('nan')"), (4, "2025-02-07", 0, 1.0))
    assert _changes(sales_table.merge_sales(second, uri)) == [(2, "updated"), (4, "added")]
    assert _stored(spark, uri) == [(1, "2025-01-05", 0), (2, "2025-02-05", 1), (3, "2025-03-05", None), (4, "2025-02-07", 0)]
    after = parted_table.current_state(spark, uri)["versions"]
    assert {m for m in after if after[m] != before[m]} == {"2025-02"}
    assert _changes(sales_table.merge_sales(second, uri)) == []
    assert parted_table.current_state(spark, uri)["versions"] == after


def test_sale_that_moves_to_another_month_stays_one_row(spark, scratch):
    uri = f"{scratch}/sales"
    sales_table.merge_sales(_sales(spark, (1, "2025-01-05", 0, 1.0)), uri)
    sales_table.merge_sales(_sales(spark, (1, "2025-04-05", 0, 1.0)), uri)
    assert _stored(spark, uri) == [(1, "2025-04-05", 0)]


def test_merge_that_stops_midway_is_repeated_whole(spark, scratch, monkeypatch):
    uri = f"{scratch}/sales"
    sales_table.merge_sales(_sales(spark, (1, "2025-01-05", 0, 1.0)), uri)
    second = _sales(spark, (1, "2025-01-05", 1, 1.0), (2, "2025-02-05", 0, 1.0))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(parted_table.fs, "replace_text_file", stop)
        with pytest.raises(OSError, match="stopped"):
            sales_table.merge_sales(second, uri)
    assert _stored(spark, uri) == [(1, "2025-01-05", 0)]
    assert _changes(sales_table.merge_sales(second, uri)) == [(1, "updated"), (2, "added")]
    assert _stored(spark, uri) == [(1, "2025-01-05", 1), (2, "2025-02-05", 0)]


def test_two_different_rows_of_one_sale_are_an_error(spark, scratch):
    with pytest.raises(ValueError, match="sale 1"):
        sales_table.merge_sales(_sales(spark, (1, "2025-01-05", 0, 1.0), (1, "2025-01-05", 1, 1.0)), f"{scratch}/sales")


def test_removing_every_row_of_a_keyed_table_leaves_it_empty(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    merge_keyed(rows, f"{scratch}/t", "k", lambda r: r, buckets=2)
    assert remove_keys(spark.createDataFrame([(9,)], "k long"), f"{scratch}/t", "k") == []
    remove_keys(rows.select("k").distinct(), f"{scratch}/t", "k")
    assert read_keyed(spark, f"{scratch}/t").collect() == []
    merge_keyed(rows, f"{scratch}/t", "k", lambda r: r)
    assert read_keyed(spark, f"{scratch}/t").count() == 3


@pytest.fixture()
def shop(spark, scratch):
    # Customers and requests are made up for the test; C1 asks to be erased.
    tables = {
        "requests": ([(1, "C1"), (1, "C1"), (2, None), (3, "C2"), (4, None)], "request_id long, customer_id string"),
        "outcomes": ([(1, 0), (1, 1), (2, 0), (3, 1)], "request_id long, returned int"),
        "scores": ([(1, None), (2, "C1"), (3, "C2"), (3, "C2")], "request_id long, customer_id string"),
    }
    uris = [f"{scratch}/{name}" for name in tables]
    for uri, (rows, schema) in zip(uris, tables.values(), strict=True):
        merge_keyed(spark.createDataFrame(rows, schema), uri, "request_id", lambda r: r, buckets=4)
    return uris


def _left(spark, uris):
    return [sorted(r["request_id"] for r in read_keyed(spark, uri).collect()) for uri in uris]


def test_erased_customers_leave_all_tables(spark, scratch, shop):
    listed = spark.createDataFrame([("C1",)], "customer_id string")
    removed, outdated = erase_customers(spark, listed, *shop, f"{scratch}/erased")
    assert sorted(map(tuple, removed.collect())) == [(1, 2, 2, 1), (2, 1, 1, 1)]
    assert _left(spark, shop) == [[3, 4], [3], [3, 3]]
    assert outdated and all(os.path.isdir(folder) for folder in outdated)
    removed, outdated = erase_customers(spark, listed, *shop, f"{scratch}/erased")
    assert removed.collect() == [] and outdated == []


def test_erasure_that_stopped_midway_is_finished_by_a_rerun(spark, scratch, shop, monkeypatch):
    from returnrisk.operators import erasure

    listed = spark.createDataFrame([("C1",)], "customer_id string")
    done = []

    def stop_before_second(*arguments):
        if done:
            raise OSError("stopped")
        done.append(remove_keys(*arguments))
        return done[0]

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "remove_keys", stop_before_second)
        with pytest.raises(OSError, match="stopped"):
            erase_customers(spark, listed, *shop, f"{scratch}/erased")
    # The request that named the customer of request 1 is gone; its outcomes and score are not.
    assert _left(spark, shop)[0] == [3, 4]
    erase_customers(spark, listed, *shop, f"{scratch}/erased")
    assert _left(spark, shop) == [[3, 4], [3], [3, 3]]


def test_exports_with_changed_headers_are_matched_by_name(spark, scratch):
    source = f"{scratch}/exports"
    os.makedirs(f"{source}/b")
    files = {
        "a.csv": " Item Name,Version ,Refunds\r\n\"a, \"\"b\"\"\", ,1\r\n,NA\r\n",
        "b/c.csv": "REFUNDS,VERSION,ITEM NAME\n2,null,x\n",
        "b/d.csv": "Item Name,Channel\ny,web\n",
        "b/e.csv": "REFUNDS,VERSION,ITEM NAME\n3,v1, z \n",
        "b/empty.csv": "",
    }
    for name, text in files.items():
        with open(f"{source}/{name}", "w", newline="") as file:
            file.write(text)
    merged = spark.read.parquet(jobs.merge_exports(spark, source, f"{scratch}/merged"))
    assert merged.columns == ["item_name", "version", "refunds", "channel"]
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [('a, "b"', " ", "1", None), (None, "NA", None, None), ("x", "null", "2", None), ("y", None, None, "web"), (" z ", "v1", "3", None)],
        key=repr,
    )
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv_by_name(spark, f"{scratch}/nothing")
