"""Return probabilities corrected to the return rates that were observed."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.operators.monitoring import P, valid_probability
from returnrisk.operators.outcomes import REQUEST_KEY, latest_outcome

# Tasks get these functions by value, so no worker needs the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOL = "model_version string, from_probability double, to_probability double, scores long, returned long"
# Probabilities are matched with their correction within bins of this width.
BINS = 1_000


def pool_neighbours(rows: Iterable[tuple]) -> list[list]:
    """Join neighbouring rows ``(from, to, scores, returned)`` until the share returned rises strictly."""
    pools: list[list] = []
    for row in rows:
        pools.append(list(row))
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, end, scores, returned = pools.pop()
            pools[-1][1:] = [end, pools[-1][2] + scores, pools[-1][3] + returned]
    return pools


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool rows sorted by model version and probability, holding only one version's pools."""
    rows = chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches)
    for version, found in groupby(rows, key=lambda row: row[0]):
        pools = [[version, *pool] for pool in pool_neighbours(row[1:] for row in found)]
        yield pd.DataFrame(pools, columns=["model_version", "from_probability", "to_probability", "scores", "returned"])


def fit_correction(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per model version the rising step function of the probability that fits the outcomes best.

    Least squares over all usable scores whose request has an outcome; each
    row is a longest run of probabilities with one ``corrected_probability``,
    the share of its scores whose purchase came back. Ranges of probabilities
    are pooled in parallel first. A pool of ``n`` scores has one of the
    fractions over ``n``, and they all differ, so few pools are left for the
    one task that joins them across ranges.
    """
    known = latest_outcome(outcomes, with_versions=False).select(REQUEST_KEY, F.col("returned").cast("long").alias("_y"))
    usable = scores.where(valid_probability()).select("model_version", REQUEST_KEY, P)
    points = usable.join(known, REQUEST_KEY).groupBy("model_version", P).agg(F.count("*").alias("scores"), F.sum("_y").alias("returned"))
    points = points.select("model_version", F.col(P).alias("from_probability"), F.col(P).alias("to_probability"), "scores", "returned")
    order = ["model_version", "from_probability"]
    ranges = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool_batches, POOL)
    joined = ranges.groupBy("model_version").applyInPandas(
        lambda pools: next(_pool_batches(iter([pools.sort_values("from_probability")]))), POOL
    )
    return joined.select(
        "model_version", "from_probability", "to_probability", "scores",
        (F.col("returned") / F.col("scores")).alias("corrected_probability"),
    )


def correct_scores(scores: DataFrame, correction: DataFrame) -> DataFrame:
    """Add ``corrected_probability`` to scores of the model versions that ``correction`` covers.

    A probability between two runs gets the value of the lower one, and one
    below all runs that of the first. Unusable probabilities and unknown model
    versions get null.
    """
    runs = Window.partitionBy("model_version").orderBy("from_probability")
    # Each run reaches to the next; the first begins at zero.
    steps = correction.select(
        F.col("model_version").alias("_version"), "corrected_probability",
        F.when(F.row_number().over(runs) == 1, F.lit(0.0)).otherwise(F.col("from_probability")).alias("_from"),
        F.lead("from_probability").over(runs).alias("_next"),
    )
    bin_of = lambda p: F.floor(p * BINS).cast("int")
    covered = F.sequence(bin_of(F.col("_from")), bin_of(F.coalesce("_next", F.lit(1.0))))
    steps = steps.withColumn("_bin", F.explode(covered))
    p = F.when(valid_probability(), F.col(P))
    fits = (
        (F.col("model_version") == F.col("_version")) & (bin_of(p) == F.col("_bin"))
        & (p >= F.col("_from")) & (F.col("_next").isNull() | (p < F.col("_next")))
    )
    return scores.join(steps, fits, "left").select(*scores.columns, "corrected_probability")
