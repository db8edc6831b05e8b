from pyspark.sql import functions as F

from returnrisk.operators import cleaning


def test_drop_incomplete_rows_counts_nan_and_null_but_not_strings(spark):
    # Made-up rows for the test.
    rows = [
        (1, "a", 1.0, 1),
        (2, None, 1.0, 1),  # null string
        (3, "b", float("nan"), 1),  # NaN double
        (4, "c", 1.0, None),  # null int
        (5, "NA", 2.0, 0),  # the text NA is a value
        (6, "null", 2.0, -1),  # so is the text null
        (7, " ", 0.0, 0),  # and a single space
        (1, "a", 1.0, 1),  # repeated row stays
    ]
    df = spark.createDataFrame(rows, "id long, s string, d double, n int")
    kept = sorted(r["id"] for r in cleaning.drop_incomplete_rows(df).collect())
    assert kept == [1, 1, 5, 6, 7]


def test_drop_incomplete_rows_quotes_dotted_names(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "id long, `a.b` int")
    assert [r["id"] for r in cleaning.drop_incomplete_rows(df).collect()] == [2]


def test_drop_is_idempotent_and_quarantine_partitions_input(spark, odd_tables):
    sales = spark.read.parquet(f"{odd_tables}/product_sales.parquet")
    kept = cleaning.drop_incomplete_rows(sales)
    assert cleaning.drop_incomplete_rows(kept).count() == kept.count()
    dropped = cleaning.quarantine_incomplete_rows(sales)
    assert kept.count() + dropped.count() == sales.count()
    assert dropped.where(F.col("n_missing") < 1).count() == 0
    assert dropped.where(F.size("missing_columns") != F.col("n_missing")).count() == 0


def test_quarantine_lists_missing_columns_in_table_order(spark):
    df = spark.createDataFrame([(1, None, float("nan"), None), (2, "x", 1.0, 3)], "id long, s string, d double, n int")
    rows = cleaning.quarantine_incomplete_rows(df, ["id"]).collect()
    assert len(rows) == 1
    assert rows[0]["missing_columns"] == ["s", "d", "n"]
    assert rows[0]["n_missing"] == 3


def test_column_null_profile_counts_only_missing(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, "x", float("nan")), (3, None, None), (4, "y", 2.0)], "id long, s string, d double"
    )
    prof = {r["column_name"]: r for r in cleaning.column_null_profile(df).collect()}
    assert prof["s"]["nulls"] == 2 and prof["s"]["nans"] == 0 and prof["s"]["rows_only_missing_here"] == 1
    assert prof["d"]["nulls"] == 1 and prof["d"]["nans"] == 1 and prof["d"]["rows_only_missing_here"] == 1
    assert prof["id"]["rows"] == 4 and prof["id"]["nulls"] == 0


def test_dedupe_is_idempotent(spark, odd_tables):
    sales = spark.read.parquet(f"{odd_tables}/product_sales.parquet")
    once = cleaning.dedupe(sales)
    n_keys = sales.select("sale_id").distinct().count()
    assert once.count() == n_keys
    assert cleaning.dedupe(once).count() == n_keys
    dups = cleaning.duplicate_keys(sales)
    assert dups.where(F.col("copies") < 2).count() == 0
    assert sales.count() - n_keys == dups.agg(F.sum(F.col("copies") - 1)).first()[0]
