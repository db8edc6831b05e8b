import os

import pytest

from returnrisk.plans import jobs
from returnrisk.sources import csv_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.mark.parametrize(
    "raw, expected",
    [(" Product ID ", "product_id"), ("Price (EUR)", "price_eur"), ("A  B", "a__b"), ("Net-Total", "net-total"),
     ("Item ID (SKU)", "item_id_sku"), (" Item Name", "item_name")],
)
def test_normalize_column_name(raw, expected):
    assert csv_files.normalize_column_name(raw) == expected


def test_colliding_names_are_an_error_naming_both():
    with pytest.raises(ValueError, match="'A B'.*'a_b'"):
        csv_files.normalized_names(["A B", "a_b"])


def test_string_read_keeps_values(spark, scratch):
    # Invented export lines: quoting, empty fields, a short line and a carriage return.
    _write(
        f"{scratch}/src/a.csv",
        ' Name,Category ,Version,Qty\n'
        '"Mug, large",Home, v1 ,2\n'
        '"Say ""hi""",Toys,NA,\n'
        'Lamp,Home,null\n'
        'Desk,Home, ,-0.00\r\n',
    )
    df = csv_files.read_csv_strings(spark, f"{scratch}/src")
    assert df.columns == ["name", "category", "version", "qty"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == sorted(
        [
            ("Mug, large", "Home", " v1 ", "2"),
            ('Say "hi"', "Toys", "NA", None),
            ("Lamp", "Home", "null", None),
            ("Desk", "Home", " ", "-0.00"),
        ]
    )


def test_inferred_types(spark, scratch):
    _write(
        f"{scratch}/src/t.csv",
        "i,b,d,dt,s,n\n1,3000000000,1.5,2020-01-02,14/04/2019,NaN\n2,1,2,2020-01-03,x,1.0\n",
    )
    df = csv_files.read_csv_inferred(spark, f"{scratch}/src")
    assert dict(df.dtypes) == {"i": "int", "b": "bigint", "d": "double", "dt": "date", "s": "string", "n": "double"}


def test_land_files_copies_bytes_and_names(spark, scratch):
    text = 'h1,h2\n"a,b",1\r\nc,2\n'
    _write(f"{scratch}/src/exports/p0/f1.csv", text)
    _write(f"{scratch}/src/exports/p1/f2.csv", "h1,h2\nd,3\n")
    raw = jobs.ingest_raw(spark, f"{scratch}/src", f"{scratch}/raw")
    with open(f"{raw}/exports/p0/f1.csv", encoding="utf-8", newline="") as f:
        assert f.read() == text
    assert os.path.exists(f"{raw}/_SUCCESS")
    assert csv_files.read_csv_strings(spark, raw).count() == 3


def test_missing_source_is_an_error_and_writes_nothing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.ingest_raw(spark, f"{scratch}/nothing-here", f"{scratch}/raw")
    assert not os.path.exists(f"{scratch}/raw")


def test_read_lines_keeps_positions(spark, scratch):
    _write(f"{scratch}/src/x/a.csv", "h\nr1\r\nr2\n")
    lines = csv_files.read_csv_lines(spark, f"{scratch}/src")
    assert sorted(tuple(r) for r in lines.collect()) == [("x/a.csv", 1, "h"), ("x/a.csv", 2, "r1"), ("x/a.csv", 3, "r2")]


def test_several_tasks_number_the_lines_of_one_file(spark, scratch):
    expected = {}
    for name, count in (("big.csv", 5000), ("x/a b.csv", 3), ("x/other.csv", 900)):
        rows = [f"{name} {i}" * (i % 4) for i in range(1, count + 1)]
        _write(f"{scratch}/src/{name}", "\n".join(rows) + "\n")
        expected |= {(name, i): row for i, row in enumerate(rows, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = csv_files.read_csv_lines(spark, f"{scratch}/src")
        assert lines.rdd.getNumPartitions() > 3
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(expected)
    assert {(r["file_name"], r["line_no"]): r["line"] for r in found} == expected


def test_clean_sales_drops_incomplete_and_unparsable_lines(spark, scratch):
    header = ("Item Name,Category,Version,Item Code,Item ID (SKU),Buyer ID,Transaction ID,Date,Final Quantity,"
              "Total Revenue,Price Reductions,Refunds,Final Revenue,Sales Tax,Overall Revenue,Refunded Item Count,"
              "Purchased Item Count")
    good = "Mug,Home,v1,IC-1,1,7,TX-1,2024-01-02,1,10.00,0.00,0.00,10.00,2.00,12.00,0,1"
    nan_tax = "Mug,Home,v1,IC-1,1,7,TX-1,2024-01-02,1,10.00,0.00,0.00,10.00,NaN,12.00,0,1"
    bad_int = "Mug,Home,v1,IC-1,x,7,TX-1,2024-01-02,1,10.00,0.00,0.00,10.00,2.00,12.00,0,1"
    short = "Mug,Home,v1,IC-1,1,7,TX-1,2024-01-02,1,10.00,0.00,0.00,10.00,2.00"
    na_version = "Mug,Home,NA,IC-1,1,7,TX-1,2024-01-02,1,10.00,0.00,0.00,10.00,2.00,12.00,0,1"
    _write(f"{scratch}/raw/f.csv", "\n".join([header, good, nan_tax, bad_int, short, na_version, good]) + "\n")
    out = jobs.clean_sales(spark, f"{scratch}/raw", f"{scratch}/cleaned")
    df = spark.read.parquet(out)
    assert df.count() == 3
    assert dict(df.dtypes)["date"] == "date" and dict(df.dtypes)["item_id_sku"] == "bigint"
    keyed = jobs.clean_sales_frame(spark, f"{scratch}/raw", with_source_key=True)
    assert sorted(r["source_key"] for r in keyed.collect()) == ["f.csv:2", "f.csv:6", "f.csv:7"]


def test_header_report_names_both_colliding_columns(spark, scratch):
    from returnrisk.plans import sales_reports

    # A made-up export whose header has two names that normalize alike.
    lines = spark.createDataFrame(
        [("f.csv", 1, "A B,a_b,c"), ("f.csv", 2, "1,2,3")], "file_name string, line_no long, line string"
    )
    lines.write.parquet(f"{scratch}/tables/sales_csv_lines.parquet")
    with pytest.raises(ValueError, match="'A B'.*'a_b'"):
        sales_reports.normalize_headers(spark, f"{scratch}/tables")


def test_inferred_types_beyond_64_bits_and_booleans(spark, scratch):
    _write(f"{scratch}/t/a.csv", "big,flag\n12345678901234567890123,TRUE\n5,false\n")
    df = csv_files.read_csv_inferred(spark, f"{scratch}/t")
    assert dict(df.dtypes) == {"big": "double", "flag": "string"}
    assert [r["flag"] for r in df.collect()] == ["TRUE", "false"]
