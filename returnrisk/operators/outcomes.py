"""Outcome feed reduction and labelled request rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import epoch_micros
from returnrisk.operators.features import LABEL

REQUEST_KEY = "request_id"

# The valid outcome of a request is its latest observation; on equal times the
# source first in ascending order, then returned=1 before returned=0.
OUTCOME_COLUMNS = ["returned", "refunded_item_count", "observed_at", "source"]


def outcome_rank():
    """Sort key whose smallest value marks the valid outcome (see ``OUTCOME_ORDER``)."""
    return F.struct(
        (-epoch_micros("observed_at")).alias("t"),
        F.col("source").alias("s"),
        (-F.col("returned")).alias("r"),
    )


def valid_outcome_aggregate():
    """Aggregate picking the valid outcome's columns; works in batch and streaming."""
    return F.min_by(F.struct(*OUTCOME_COLUMNS), outcome_rank())


def latest_outcome(outcomes: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per request: its valid outcome, plus ``versions`` (its number of outcome rows).

    One aggregate on ``request_id`` with ``min_by`` over the ordering key. Each
    task sorts its rows and combines them before the shuffle.
    """
    aggs = [valid_outcome_aggregate().alias("_o")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = outcomes.groupBy(REQUEST_KEY).agg(*aggs)
    cols = [REQUEST_KEY] + [f"_o.{c}" for c in OUTCOME_COLUMNS] + (["versions"] if with_versions else [])
    return out.select(*cols)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; resent requests are exact copies, so a hash ``distinct`` suffices."""
    return requests.distinct()


def request_training_set(requests: DataFrame, outcomes: DataFrame, fields: list[str]) -> DataFrame:
    """Each distinct request that has an outcome, with ``y`` = returned of its valid outcome.

    Both sides are partitioned on ``request_id`` by their own shuffles, so
    the join adds no exchange.
    """
    latest = latest_outcome(outcomes, with_versions=False).select(REQUEST_KEY, F.col("returned").cast("int").alias(LABEL))
    reqs = distinct_requests(requests.select(REQUEST_KEY, *fields))
    return reqs.join(latest, REQUEST_KEY, "inner").select(REQUEST_KEY, *fields, LABEL)
