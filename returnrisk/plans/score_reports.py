"""Named reports on stored return scores (the ``scored_returns`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnrisk.operators import calibration, monitoring
from returnrisk.session import work_dir
from returnrisk.sources.parquet import write_parquet
from returnrisk.sources.tables import OUTCOMES, REQUESTS, SCORES, read_table


def _scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, SCORES)


def prediction_range_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version: stored scores that are not usable probabilities (null, NaN, out of range) and rows missing an id."""
    return monitoring.prediction_range_audit(_scores(spark, tables))


def latest_score_per_request(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent stored probability of each request and how often it was scored."""
    return monitoring.latest_score_per_request(_scores(spark, tables))


def calibration_by_decile(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version and probability decile: mean predicted probability against observed return rate."""
    return monitoring.calibration_by_decile(_scores(spark, tables), read_table(spark, tables, OUTCOMES))


def brier_score_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Mean squared error of stored probabilities against valid outcomes, per model version, ranked."""
    return monitoring.brier_score_by_model(_scores(spark, tables), read_table(spark, tables, OUTCOMES))


def model_version_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version: accuracy at 0.5, Brier score and exact AUC of valid stored scores."""
    return monitoring.model_version_scorecard(_scores(spark, tables), read_table(spark, tables, OUTCOMES))


def score_latency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version: seconds from a request's arrival to its stored score."""
    return monitoring.score_latency_report(_scores(spark, tables), read_table(spark, tables, REQUESTS))


def calibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version, the return rate observed for each run of probabilities, stored to correct later scores."""
    correction = calibration.fit_correction(_scores(spark, tables), read_table(spark, tables, OUTCOMES))
    return spark.read.parquet(write_parquet(correction, f"{work_dir(spark, 'calibration')}/correction"))
