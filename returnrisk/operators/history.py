"""What was known of a customer's and a product's earlier returns when a request was made.

Requests and outcomes go on one time line per customer and per product. An
outcome changes the counts when it is observed; a request reads the counts as
they stand at that moment. So a feature never holds anything that became known
later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import epoch_micros
from returnrisk.operators.outcomes import REQUEST_KEY
from returnrisk.session import cut_lineage

# A time line with more events than this is cut into parts of about this many.
PART_EVENTS = 1_000_000

# The ids whose history a request gets, with the prefix of the columns.
SUBJECTS = {"customer": "customer_id", "product": "product_id"}


def outcome_changes(outcomes: DataFrame) -> DataFrame:
    """How each observation changes what is known of its request: ``_at``, ``_outcomes`` and ``_returns``.

    The first observation adds an outcome; a correction only moves the number
    of returns, by -1, 0 or 1. Of observations at the same moment the source
    first in ascending order counts, then a return before none. The changes up
    to any moment add up to the outcome valid then.
    """
    seen = outcomes.select(REQUEST_KEY, epoch_micros("observed_at").alias("_at"), "source", "returned")
    # One exchange on the request serves the aggregate, the window and the join that follows.
    valid = (
        seen.repartition(REQUEST_KEY)
        .groupBy(REQUEST_KEY, "_at")
        .agg((-F.min(F.struct("source", (-F.col("returned")).alias("r")))["r"]).alias("_returned"))
    )
    before = F.lag("_returned").over(Window.partitionBy(REQUEST_KEY).orderBy("_at"))
    return valid.select(
        REQUEST_KEY,
        "_at",
        F.when(before.isNull(), 1).otherwise(0).alias("_outcomes"),
        (F.col("_returned") - F.coalesce(before, F.lit(0))).alias("_returns"),
    )


def running_counts(
    events: DataFrame, line: Sequence[str], order: Sequence[str], counts: Sequence[str], part_events: int = PART_EVENTS
) -> DataFrame:
    """Replace ``counts`` by their running sums along each time line, the row itself included.

    ``line`` names the columns that tell time lines apart and ``order`` those
    that order one, the first being a whole number. A long line is cut into
    parts of even duration that are summed up apart; the sums of the earlier
    parts are then added, so no task has to sort a whole one. ``events`` is
    read three times.
    """
    at = F.col(order[0])
    sizes = events.groupBy(*line).agg(F.count("*").alias("_n"), F.min(at).alias("_from"), F.max(at).alias("_to"))
    # At most one line in part_events rows is long, so the list stays small.
    long = sizes.where(F.col("_n") > part_events).withColumn("_parts", F.ceil(F.col("_n") / part_events))
    share = (at - F.col("_from")) / (F.col("_to") - F.col("_from") + 1)
    part = F.coalesce(F.floor(share * F.col("_parts")), F.lit(0)).alias("_part")
    cut = events.join(F.broadcast(long), list(line), "left").select(*events.columns, part)

    totals = cut.groupBy(*line, "_part").agg(*[F.sum(c).alias(f"{c}_before") for c in counts])
    earlier = Window.partitionBy(*line).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*line, "_part", *[F.coalesce(F.sum(f"{c}_before").over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    so_far = Window.partitionBy(*line, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumns({c: F.sum(c).over(so_far) for c in counts}).join(totals, [*line, "_part"])
    return summed.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in counts}).select(*events.columns)


def request_history(requests: DataFrame, outcomes: DataFrame, part_events: int = PART_EVENTS) -> DataFrame:
    """Known outcomes and returns of the other requests of each request's customer and product.

    One row per ``request_id`` with ``customer_outcomes``, ``customer_returns``,
    ``product_outcomes`` and ``product_returns``. Known is what was observed
    before ``requested_at``, in its version of that moment; the request's own
    outcome never counts. A missing customer or product has null counts.
    """
    made = requests.select(REQUEST_KEY, *SUBJECTS.values(), epoch_micros("requested_at").alias("_made"))
    made = made.repartition(REQUEST_KEY).distinct()
    joined = cut_lineage(made.join(outcome_changes(outcomes), REQUEST_KEY, "left"))

    # What a request knows of itself is taken off its counts again.
    own = lambda c: F.coalesce(F.sum(F.when(F.col("_at") < F.col("_made"), F.col(c))), F.lit(0)).alias(c)
    asking = joined.groupBy(REQUEST_KEY, *SUBJECTS.values(), "_made").agg(own("_outcomes"), own("_returns"))
    asking = cut_lineage(asking)

    subject = F.explode(F.array(*[F.struct(F.lit(k).alias("_kind"), F.col(c).alias("_id")) for k, c in SUBJECTS.items()]))
    columns = ["_kind", "_id", "_time", "_is_change", REQUEST_KEY, "_outcomes", "_returns"]
    changes = joined.where(F.col("_at").isNotNull()).withColumns({"_time": F.col("_at"), "_is_change": F.lit(1)})
    reads = asking.withColumns({"_time": F.col("_made"), "_is_change": F.lit(0), "_outcomes": F.lit(0), "_returns": F.lit(0)})
    events = changes.unionByName(reads, allowMissingColumns=True).withColumn("_subject", subject).select("*", "_subject.*")
    # A request made at the moment of an observation does not know it yet: reads come first.
    events = cut_lineage(events.where(F.col("_id").isNotNull()).select(*columns))
    known = running_counts(events, ["_kind", "_id"], ["_time", "_is_change"], ["_outcomes", "_returns"], part_events)
    known = known.where(F.col("_is_change") == 0)

    of = lambda kind, c: F.max(F.when(F.col("_kind") == kind, F.col(c))).alias(f"{kind}{c}_known")
    known = known.groupBy(REQUEST_KEY).agg(*[of(kind, c) for kind in SUBJECTS for c in ("_outcomes", "_returns")])
    return asking.join(known, REQUEST_KEY, "left").select(
        REQUEST_KEY,
        *[(F.col(f"{kind}{c}_known") - F.col(c)).cast("long").alias(f"{kind}{c}") for kind in SUBJECTS for c in ("_outcomes", "_returns")],
    )
