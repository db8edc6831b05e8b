from collections import Counter

import pytest
from pyspark.sql import functions as F

from returnrisk.operators import features


def _dictionary(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    d = features.fit_category_dictionary(df, ["c"])
    return {r["value"]: r["idx"] for r in d.collect()}, d


def test_ties_go_by_code_point_order(spark):
    idx, _ = _dictionary(spark, ["b", "b", "a", "a", "Z", "Z", "c"])
    assert idx == {"Z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0}


def test_numbers_as_strings_rank_by_text(spark):
    idx, _ = _dictionary(spark, ["10", "9", "2", "2", "10", "9", "2"])
    assert idx == {"2": 0.0, "10": 1.0, "9": 2.0}


def test_dictionary_is_dense_and_monotone(spark, tables):
    sales = spark.read.parquet(f"{tables}/product_sales.parquet")
    d = features.fit_category_dictionary(sales.where("category IS NOT NULL AND version IS NOT NULL"), ["category", "version"])
    for col in ("category", "version"):
        rows = sorted((r["idx"], r["row_count"]) for r in d.where(F.col("column_name") == col).collect())
        assert [i for i, _ in rows] == [float(i) for i in range(len(rows))]
        counts = [n for _, n in rows]
        assert counts == sorted(counts, reverse=True)


def test_dictionary_of_many_values_equals_plain_sorting(spark):
    rows = [(f"v{i % 700}", None if i % 5 else f"w{i * i % 900}") for i in range(3000)]
    found = features.fit_category_dictionary(spark.createDataFrame(rows, "a string, b string").repartition(7), ["a", "b"]).collect()
    for column, values in zip("ab", zip(*rows, strict=True), strict=True):
        counts = Counter(v for v in values if v is not None)
        ranked = sorted(counts, key=lambda v: (-counts[v], v))
        got = {r["value"]: (r["row_count"], r["idx"]) for r in found if r["column_name"] == column}
        assert got == {v: (counts[v], float(i)) for i, v in enumerate(ranked)}


def test_unknown_value_fails_by_default_and_keep_gives_dictionary_size(spark):
    _, d = _dictionary(spark, ["b", "b", "a", "a", "Z", "Z", "c"])
    strict = features.indexer_from_dictionary(d, ["c"], "error")
    probe = spark.createDataFrame([("q",), (None,)], "c string")
    with pytest.raises(Exception):
        features.replace_with_index(probe, strict, ["c"]).collect()
    keep = features.indexer_from_dictionary(d, ["c"], "keep")
    assert [r["c"] for r in features.replace_with_index(probe, keep, ["c"]).collect()] == [4.0, 4.0]


def test_large_dictionaries_are_joined(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "abc"[i % 3 % (1 + i % 2)], f"v{i % 7}") for i in range(50)], "id long, c string, d string")
    dictionary = features.fit_category_dictionary(rows, ["c", "d"])
    shipped = features.encode_categories(rows, dictionary, ["c", "d"])
    expected = sorted(shipped.collect())
    monkeypatch.setattr(features, "MAX_DICTIONARY_SIZE", 3)
    joined = features.encode_categories(rows, dictionary, ["c", "d"])
    assert joined.dtypes == shipped.dtypes and sorted(joined.collect()) == expected
    for odd in ("unseen", None):
        probe = spark.createDataFrame([(1, odd, "v1")], rows.schema)
        with pytest.raises(Exception, match="not in the dictionary"):
            features.encode_categories(probe, dictionary, ["c", "d"]).collect()


def test_label_signs(spark):
    df = spark.createDataFrame([(2,), (0,), (-1,), (None,)], "refunded_item_count int")
    assert [r["y"] for r in features.derive_return_label(df).collect()] == [1, 0, 0, 0]


def test_select_features_names_missing_column(spark):
    df = spark.createDataFrame([(1, "a")], "sale_id long, category string")
    with pytest.raises(ValueError, match="version"):
        features.select_features(df, features.SALES_FEATURES, keys=["sale_id"])


def test_encoded_table_column_order_and_no_metadata(spark, tables):
    sales = spark.read.parquet(f"{tables}/product_sales.parquet").na.drop()
    table = features.encode_feature_table(sales.where(~F.isnan("sales_tax")))
    assert table.columns == list(features.SALES_FEATURES.numeric) + ["y", "category", "version"]
    assert table.schema["category"].metadata == {}
