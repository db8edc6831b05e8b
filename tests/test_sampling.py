import math

from pyspark.sql import functions as F

from returnrisk.operators import sampling


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["side"] for r in sampling.train_test_split(df.repartition(1), "k").collect()}
    b = {r["k"]: r["side"] for r in sampling.train_test_split(df.repartition(7), "k").collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.17 < share < 0.23


def test_exact_split_size_and_containment(spark):
    df = spark.range(0, 4321).withColumnRenamed("id", "k")
    df = df.union(df.limit(100))  # repeated keys count once
    exact = sampling.exact_test_keys(df, "k")
    rows = {r["k"]: r["side"] for r in exact.collect()}
    assert len(rows) == 4321
    test = {k for k, s in rows.items() if s == "test"}
    assert len(test) == math.ceil(0.2 * 4321)
    hashed = {r["k"] for r in sampling.train_test_split(df, "k").where("side = 'test'").collect()}
    assert test <= hashed or hashed <= test


def test_exact_split_brute_force(spark):
    df = spark.range(0, 997).withColumnRenamed("id", "k")
    hashed = df.withColumn("h", sampling.split_hash("k")).collect()
    order = sorted(hashed, key=lambda r: (r["h"] % 100, r["h"], r["k"]))
    want = {r["k"] for r in order[: math.ceil(0.2 * 997)]}
    got = {r["k"] for r in sampling.exact_test_keys(df, "k").where("side = 'test'").collect()}
    assert got == want


def test_first_rows_count_copies_once(spark):
    base = spark.range(0, 50).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    first = base.withColumn("h", sampling.split_hash("k")).orderBy("h", "k").limit(3)
    copies = base.join(first.select("k"), "k")
    df = base.unionByName(copies).unionByName(copies)  # the first keys appear three times
    out = sampling.first_rows_by_hash(df, "k", ["v"], 5).collect()
    assert [r["position"] for r in out] == [1, 2, 3, 4, 5]
    assert len({r["v"] for r in out}) == 5


def test_folds_cover_every_row_once(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k").withColumn("f", sampling.fold_of("k", 5))
    counts = {r["f"]: r["count"] for r in df.groupBy("f").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4} and sum(counts.values()) == 1000


def test_first_rows_absorb_copies_of_one_key(spark):
    rows = spark.range(200_000).selectExpr("if(id < 199990, 1, id) AS k", "if(id < 199990, 1, id) * 2 AS v")
    got = sampling.first_rows_by_hash(rows, "k", ["v"], 5).collect()
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5] and len({r["v"] for r in got}) == 5
