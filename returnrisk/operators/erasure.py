"""Erasing customers from the stored requests, outcomes and scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.operators.outcomes import REQUEST_KEY
from returnrisk.session import cut_lineage
from returnrisk.sources import fs
from returnrisk.sources.keyed_table import read_keyed, remove_keys

CUSTOMER = "customer_id"


def erase_customers(
    spark: SparkSession, listed: DataFrame, requests_uri: str, outcomes_uri: str, scores_uri: str, log_uri: str
) -> tuple[DataFrame, list[str]]:
    """Remove every row about a request of the ``listed`` customers from three keyed tables.

    A request is erased when any of its rows in requests or scores names a
    listed ``customer_id``, so rows without a customer go too. The erased
    request ids are logged before a table changes: a rerun after a stop midway
    still knows them when the rows that named the customer are gone, and later
    runs also erase outcomes that arrive late.

    Returns the rows removed per request (``request_rows``, ``outcome_rows``,
    ``score_rows``) and the replaced folders. No reader uses these any longer,
    but they hold the erased rows until the caller deletes them.
    """
    naming = [read_keyed(spark, uri).select(REQUEST_KEY, CUSTOMER) for uri in (requests_uri, scores_uri)]
    named = naming[0].unionByName(naming[1]).join(listed.select(CUSTOMER), CUSTOMER, "left_semi")
    found = cut_lineage(named.select(REQUEST_KEY).distinct())
    if not found.isEmpty() or not fs.exists(spark, log_uri):
        found.write.mode("append").parquet(log_uri)
    erased = cut_lineage(spark.read.schema(found.schema).parquet(log_uri).distinct())

    stored = {"request_rows": requests_uri, "outcome_rows": outcomes_uri, "score_rows": scores_uri}
    rows = [
        read_keyed(spark, uri).select(REQUEST_KEY).join(erased, REQUEST_KEY, "left_semi").select(REQUEST_KEY, F.lit(name).alias("_table"))
        for name, uri in stored.items()
    ]
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in stored]
    removed = cut_lineage(reduce(DataFrame.unionByName, rows).groupBy(REQUEST_KEY).agg(*counts))
    outdated = [folder for uri in stored.values() for folder in remove_keys(erased, uri, REQUEST_KEY)]
    return removed, outdated
