"""Property checks with generated inputs, each checked in one Spark job."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnrisk.functions.columns import split_hash
from returnrisk.sources.csv_files import normalize_column_name


def _python_hash(key: int, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=200))
def test_split_hash_is_md5_prefix(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long").select("k", split_hash("k").alias("h"))
    assert all(r["h"] == _python_hash(r["k"]) for r in df.collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" ()AbZ-_xé", max_size=12), min_size=1, max_size=50))
def test_header_rule_matches_sql_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "raw_name string")
    sql_rule = F.regexp_replace(F.replace(F.lower(F.btrim("raw_name", F.lit(" \t\r\n\f\u000b"))), F.lit(" "), F.lit("_")), r"[()]", "")
    for r in df.select("raw_name", sql_rule.alias("n")).collect():
        assert r["n"] == normalize_column_name(r["raw_name"])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=300), st.integers(1, 3))
def test_exact_split_matches_brute_force(spark, keys, repeats):
    import math

    from returnrisk.operators.sampling import exact_test_keys

    rows = [(k,) for k in keys] * repeats  # repeated keys count once
    distinct = sorted(set(keys))
    order = sorted(distinct, key=lambda k: (_python_hash(k) % 100, _python_hash(k), k))
    want = set(order[: math.ceil(0.2 * len(distinct))])
    df = spark.createDataFrame(rows, "k long")
    got = {r["k"] for r in exact_test_keys(df, "k").where("side = 'test'").collect()}
    assert got == want
