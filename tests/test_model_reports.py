"""Quality and consistency laws of the model reports on the mid-sized tables."""

import pytest
from pyspark.sql import functions as F

from returnrisk.plans import request_model, sales_model

LEAKY = {"final_quantity", "refunds", "final_revenue", "sales_tax", "overall_revenue"}


def test_sales_forest_quality(spark, tables):
    desc = sales_model.train_random_forest(spark, tables).first()
    assert desc["num_trees"] == 100 and desc["num_features"] == 10 and desc["train_accuracy"] >= 0.97
    h = sales_model.holdout_accuracy(spark, tables).first()
    assert h["accuracy"] >= 0.97 and h["n_correct"] == round(h["accuracy"] * h["n_test"])
    cm = {(r["y"], r["prediction"]): r["rows"] for r in sales_model.confusion_matrix(spark, tables).collect()}
    assert len(cm) == 4 and (cm[(0, 1)] + cm[(1, 0)]) <= 0.03 * sum(cm.values())
    auc = sales_model.roc_auc(spark, tables).first()
    assert auc["auc"] >= 0.98


def test_importances_expose_leaky_features(spark, tables):
    rows = sales_model.feature_importances(spark, tables).collect()
    assert len(rows) == 10 and sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in rows) == list(range(1, 11))
    assert sum(r["importance"] for r in rows if r["feature"] in LEAKY) >= 0.5


def test_reload_scores_identically(spark, tables):
    df = sales_model.save_and_reload_model(spark, tables)
    assert df.where("p_before != p_after OR p_before < 0 OR p_before > 1").count() == 0


def test_predictions_and_purchase_time_model(spark, tables):
    pred = sales_model.predict_class(spark, tables)
    assert pred.where("prediction NOT IN (0, 1)").count() == 0
    assert pred.where("prediction = y").count() >= 0.97 * pred.count()
    honest = sales_model.train_purchase_time_model(spark, tables).first()
    assert honest["accuracy"] >= honest["majority_share"] - 0.01 and honest["auc"] >= 0.6


def test_run_log_keeps_both_runs(spark, tables):
    log = sales_model.log_training_run(spark, tables).collect()
    assert len({r["run_id"] for r in log}) == 2
    by_trees = {r["n_estimators"]: r for r in log}
    assert by_trees[100]["started_at"] > by_trees[20]["started_at"]
    assert all(r["accuracy"] >= 0.97 for r in log)


def test_request_model_quality(spark, tables):
    r = request_model.train_request_model(spark, tables).first()
    assert r["accuracy"] >= 0.74 and r["accuracy"] - r["majority_share"] >= 0.1
    scored = request_model.score_returns(spark, tables)
    means = {row["long"]: row["p"] for row in scored.join(
        spark.read.parquet(f"{tables}/score_requests.parquet").select("request_id", "delivery_time_days").distinct(),
        "request_id").groupBy((F.col("delivery_time_days") > 10).alias("long")).agg(F.avg("return_probability").alias("p")).collect()}
    assert means[True] - means[False] >= 0.25


def test_tuning_reports(spark, tables):
    folds = request_model.cross_validated_accuracy(spark, tables).collect()
    assert sorted(f["fold"] for f in folds) == [0, 1, 2, 3, 4]
    assert sum(f["n_test"] for f in folds) == request_model.request_training_set(spark, tables).count()
    assert all(f["accuracy"] >= 0.72 for f in folds)
    grid = request_model.grid_search_forest(spark, tables).collect()
    assert len(grid) == 4 and sum(g["chosen"] for g in grid) == 1
    th = request_model.threshold_tuning(spark, tables).collect()
    assert len(th) == 19 and sum(t["best"] for t in th) == 1 and max(t["f1"] for t in th) >= 0.6


def test_batch_scores_rank_outcomes(spark, tables):
    from returnrisk.operators import outcomes, training

    scored = request_model.batch_score_requests(spark, tables)
    reqs = spark.read.parquet(f"{tables}/score_requests.parquet")
    assert scored.count() == reqs.count()
    latest = outcomes.latest_outcome(spark.read.parquet(f"{tables}/request_outcomes.parquet"), with_versions=False)
    labelled = scored.distinct().join(latest.select("request_id", F.col("returned").alias("y")), "request_id")
    assert training.area_under_roc(labelled) >= 0.75


def test_models_train_on_the_odd_tables(spark, odd_tables):
    h = sales_model.holdout_accuracy(spark, odd_tables).first()
    assert h["accuracy"] >= 0.97
    r = request_model.train_request_model(spark, odd_tables).first()
    assert r["accuracy"] >= 0.74
