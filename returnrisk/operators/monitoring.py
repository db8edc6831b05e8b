"""Checks on stored return scores: usability, calibration, accuracy, latest score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.operators.outcomes import REQUEST_KEY, latest_outcome
from returnrisk.functions.columns import epoch_micros
from returnrisk.operators.training import area_under_roc

P = "return_probability"


def valid_probability():
    """True for a usable probability: not null, not NaN, within [0, 1]."""
    p = F.col(P)
    return p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1)


def prediction_range_audit(scores: DataFrame) -> DataFrame:
    """Per model version: rows, nulls, NaNs, values below 0 or above 1, rows missing an id."""
    p = F.col(P)
    finite = p.isNotNull() & ~F.isnan(p)
    return scores.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_if(p.isNull()).alias("nulls"),
        F.count_if(F.isnan(p)).alias("nans"),
        F.count_if(finite & (p < 0)).alias("below_zero"),
        F.count_if(finite & (p > 1)).alias("above_one"),
        F.count_if(F.col("product_id").isNull() | F.col("customer_id").isNull()).alias("missing_ids"),
    )


def latest_score_per_request(scores: DataFrame) -> DataFrame:
    """Most recent score per request (ties: larger score_id) and how often it was scored.

    ``max_by`` needs no window: rows are combined before the shuffle, in a sort aggregate.
    """
    latest = F.max_by(
        F.struct("score_id", "model_version", P, "scored_at"),
        F.struct("scored_at", "score_id"),
    )
    return (
        scores.groupBy(REQUEST_KEY)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("times_scored"))
        .select(REQUEST_KEY, "_l.score_id", "_l.model_version", f"_l.{P}", "_l.scored_at", "times_scored")
    )


def scores_with_outcome(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Valid scores whose request has an outcome, with ``y`` from the valid outcome."""
    latest = latest_outcome(outcomes, with_versions=False).select(
        REQUEST_KEY, F.col("returned").cast("int").alias("y")
    )
    return scores.where(valid_probability()).select(REQUEST_KEY, "model_version", P).join(latest, REQUEST_KEY)


def calibration_by_decile(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per model version and probability decile: scores, mean probability, observed return rate."""
    bucket = F.least(F.floor(F.col(P) * 10), F.lit(9)).cast("int")
    return (
        scores_with_outcome(scores, outcomes)
        .groupBy("model_version", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("scores"),
            F.avg(P).alias("mean_probability"),
            F.avg(F.col("y").cast("double")).alias("observed_rate"),
        )
    )


def brier_score_by_model(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean squared error of probabilities against outcomes per model version, ranked."""
    agg = (
        scores_with_outcome(scores, outcomes)
        .groupBy("model_version")
        .agg(
            F.count(F.lit(1)).alias("scores"),
            F.avg(F.pow(F.col(P) - F.col("y"), 2)).alias("brier"),
        )
    )
    # One row per model version reaches this window.
    w = Window.orderBy(F.asc("brier"), F.asc("model_version"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def model_version_scorecard(scores: DataFrame, outcomes: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per model version: valid scores with an outcome, positives, accuracy at ``cut``, Brier score and exact AUC.

    Counts and means come from one aggregation; the AUC of each version is
    MLlib's exact, range-partitioned computation (one per version, and
    versions are few).
    """
    rows = scores_with_outcome(scores, outcomes)
    agg = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_if(F.col("y") == 1).alias("positives"),
        F.avg(((F.col(P) >= cut).cast("int") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col(P) - F.col("y"), 2)).alias("brier"),
    )
    cached = rows.persist()
    try:
        aucs = []
        for r in agg.collect():
            both = 0 < r["positives"] < r["scores"]
            one = cached.where(F.col("model_version") == r["model_version"])
            aucs.append((r["model_version"], area_under_roc(one) if both else None))
    finally:
        cached.unpersist()
    auc_table = scores.sparkSession.createDataFrame(aucs, "model_version string, auc double")
    return agg.join(auc_table, "model_version", "left").select(
        "model_version", "scores", "positives", "accuracy", "brier", "auc"
    )


def score_latency_report(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Per model version: how long after a request arrived it was scored.

    Each stored score is matched to its request (one row per request id, as
    resent copies are identical); ``mean_latency_s`` and ``max_latency_s``
    are seconds from ``received_at`` to ``scored_at``; ``within_hour`` counts
    scores made less than an hour after arrival, ``before_arrival`` scores
    stamped before the request arrived.
    """
    arrived = requests.select(REQUEST_KEY, "received_at").distinct()
    joined = scores.select(REQUEST_KEY, "model_version", "scored_at").join(arrived, REQUEST_KEY)
    latency = (epoch_micros("scored_at") - epoch_micros("received_at")) / F.lit(1_000_000.0)
    return (
        joined.withColumn("_s", latency)
        .groupBy("model_version")
        .agg(
            F.count(F.lit(1)).alias("scores"),
            F.avg("_s").alias("mean_latency_s"),
            F.max("_s").alias("max_latency_s"),
            F.count_if((F.col("_s") >= 0) & (F.col("_s") < 3600)).alias("within_hour"),
            F.count_if(F.col("_s") < 0).alias("before_arrival"),
        )
    )
