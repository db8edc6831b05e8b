import pytest
from pyspark.sql import functions as F

from returnrisk.operators import artifacts, features, training
from returnrisk.operators.features import FeatureSpec
from returnrisk.operators.training import ForestParams, OneClassError

SPEC = FeatureSpec(numeric=("x", "days"), categorical=("cat",))
SMALL = ForestParams(num_trees=20, max_depth=5, seed=42)


def _planted(spark, n=3000, categories=6):
    """Made-up rows for the test, labelled by a planted rule: long delivery, or category c3 with large x."""
    df = spark.range(0, n).select(
        F.col("id").alias("k"),
        (F.col("id") % 97).cast("double").alias("x"),
        ((F.col("id") * 7) % 21 + 1).cast("int").alias("days"),
        F.concat(F.lit("c"), (F.col("id") % categories).cast("string")).alias("cat"),
    )
    y = ((F.col("days") > 10) | ((F.col("cat") == "c3") & (F.col("x") > 50))).cast("int")
    return df.withColumn("y", y)


def _encode(df, spec=SPEC):
    d = features.fit_category_dictionary(df, spec.categorical)
    idx = features.indexer_from_dictionary(d, spec.categorical, "keep")
    out = idx.transform(df)
    for c in spec.categorical:
        out = out.withMetadata(c + "_idx", {})
    return out, idx


def test_forest_learns_a_planted_rule(spark):
    df, _ = _encode(_planted(spark))
    train, test = df.where("k % 5 != 0"), df.where("k % 5 = 0")
    model = training.fit_forest(train, SPEC, SMALL)
    m = training.holdout_metrics(training.predict(model, test, keep=["k", "y"])).first()
    assert m["accuracy"] >= 0.95 and m["accuracy"] > m["majority_share"]


def test_one_class_is_refused(spark):
    df, _ = _encode(_planted(spark).withColumn("y", F.lit(0)))
    with pytest.raises(OneClassError):
        training.fit_forest(df, SPEC, SMALL)


def test_category_with_more_values_than_bins_trains(spark):
    df, _ = _encode(_planted(spark, categories=40))
    model = training.fit_forest(df, SPEC, ForestParams(num_trees=5, max_depth=4, max_bins=32))
    assert training.forest_of(model).getNumTrees == 5


def test_missing_numbers_still_score(spark):
    df, idx = _encode(_planted(spark))
    model = training.fit_forest(df, SPEC, SMALL, indexer=idx)
    probe = spark.createDataFrame([(1, None, None, None), (2, 3.0, 15, "unseen")], "k long, x double, days int, cat string")
    out = training.predict(model, probe, keep=["k"]).collect()
    assert all(0.0 <= r["return_probability"] <= 1.0 for r in out)


def test_auc_matches_brute_force_with_ties(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (1, 0.7), (0, 0.7)]
    df = spark.createDataFrame(rows, "y int, return_probability double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert training.area_under_roc(df) == pytest.approx(brute)


def test_threshold_and_confusion_counts_match_brute_force(spark):
    rows = [(1, 0.9, 1), (0, 0.8, 1), (1, 0.4, 0), (0, 0.2, 0), (1, 0.6, 1), (0, 0.05, 0)]
    df = spark.createDataFrame(rows, "y int, return_probability double, prediction int")
    got = {r["threshold"]: r for r in training.threshold_metrics(df, [0.5, 0.95]).collect()}
    tp, fp, fn = 2, 1, 1
    assert got[0.5]["precision"] == pytest.approx(tp / (tp + fp))
    assert got[0.5]["recall"] == pytest.approx(tp / (tp + fn))
    assert got[0.95]["f1"] == 0.0
    cm = {(r["y"], r["prediction"]): r["rows"] for r in training.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_stored_model_scores_exactly_as_before(spark, scratch):
    df, idx = _encode(_planted(spark))
    model = training.fit_forest(df, SPEC, SMALL, indexer=idx)
    schema = df.select("x", "days", "cat").schema
    loc = artifacts.save_model(model, scratch, "run1", schema, df.select("x", "days", "cat").limit(5))
    loaded = artifacts.load_model(loc)
    raw = df.drop("cat_idx")
    a = training.predict(model, raw, keep=["k"]).withColumnRenamed("return_probability", "a")
    b = training.predict(loaded, raw, keep=["k"]).withColumnRenamed("return_probability", "b")
    assert a.join(b, "k").where("a != b").count() == 0
    assert artifacts.load_input_schema(spark, loc) == schema
    assert artifacts.load_example(spark, loc).count() == 5
    assert artifacts.load_model(f"{scratch}/runs/run1") is not None


def test_run_log_is_append_only(spark, scratch):
    log = f"{scratch}/runs"
    for i, trees in enumerate((20, 100)):
        artifacts.append_run(
            spark, log, artifacts.RunRecord(f"r{i}", "exp", trees, 5, 0.9, artifacts.utc_now())
        )
    rows = sorted(artifacts.read_run_log(spark, log).collect(), key=lambda r: r["started_at"])
    assert [r["run_id"] for r in rows] == ["r0", "r1"]


def test_fit_does_not_depend_on_input_partitioning(spark):
    df, _ = _encode(_planted(spark, n=2000))
    a = training.fit_forest(df.repartition(1), SPEC, SMALL)
    b = training.fit_forest(df.repartition(5, "x"), SPEC, SMALL)
    pa = training.predict(a, df, keep=["k"]).withColumnRenamed("return_probability", "pa")
    pb = training.predict(b, df, keep=["k"]).withColumnRenamed("return_probability", "pb")
    assert pa.join(pb, "k").where("pa != pb").count() == 0


def test_large_training_sets_train_on_merged_bins(spark, scratch, monkeypatch):
    # Made-up rows for the test: every row has an x of its own.
    rows = _planted(spark, n=6000).withColumn("x", F.col("x") + F.col("k") / 10000)
    df, idx = _encode(rows)
    trained = []
    fit = training.RandomForestClassifier.fit
    monkeypatch.setattr(training.RandomForestClassifier, "fit", lambda self, data: trained.append(data.count()) or fit(self, data))
    params = ForestParams(num_trees=20, max_depth=5, bin_above=1000)
    forests = []
    for partitions in (2, 5):
        model = training.fit_forest(df.repartition(partitions), SPEC, params, indexer=idx)
        forests.append(training.forest_of(model).toDebugString.split("\n", 1)[1])
    assert forests[0] == forests[1]
    assert trained[0] == trained[1] < 5000
    model.write().overwrite().save(f"{scratch}/binned")
    loaded = artifacts.load_model(f"{scratch}/binned")
    assert training.holdout_metrics(training.predict(loaded, rows, keep=["k", "y"])).first()["accuracy"] >= 0.95


def test_a_frequent_value_has_its_own_bin(spark):
    x = F.when(F.col("id") % 3 > 0, 0.0).otherwise(F.col("id") / 10)
    df = spark.range(1, 3001).select(F.when(F.col("id") % 2 == 0, x).otherwise(-x).alias("x"), F.lit(7.0).alias("same"))
    out = training.fit_bins(df, ["x", "same"], 16).transform(df)
    zero = [r["x_bin"] for r in out.where("x = 0").select("x_bin").distinct().collect()]
    assert len(zero) == 1 and out.where(F.col("x_bin") == zero[0]).where("x != 0").isEmpty()
    assert 8 <= out.select("x_bin").distinct().count() <= 16
    assert out.select("same_bin").distinct().count() == 1
