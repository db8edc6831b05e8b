"""Stored models and the append-only run log.

Layout under a model root::

    <root>/runs/<run_id>/              the model of a training run (PipelineModel)
    <root>/runs/<run_id>.schema.json   its input schema (the fields scoring requires)
    <root>/runs/<run_id>.output.json   its output schema
    <root>/runs/<run_id>.example/      five example input rows (Parquet)
    <root>/current                     names the run whose model scoring loads

The run log is a Parquet table that is only ever appended to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from returnrisk.sources import fs

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("experiment", StringType(), False),
        StructField("n_estimators", IntegerType(), False),
        StructField("max_depth", IntegerType(), False),
        StructField("accuracy", DoubleType(), True),
        StructField("started_at", TimestampNTZType(), False),
        StructField("n_train", LongType(), True),
        StructField("n_test", LongType(), True),
        StructField("n_test_positive", LongType(), True),
        StructField("model_location", StringType(), True),
    ]
)


@dataclass(frozen=True)
class RunRecord:
    run_id: str
    experiment: str
    n_estimators: int
    max_depth: int
    accuracy: float | None
    started_at: dt.datetime
    n_train: int | None = None
    n_test: int | None = None
    n_test_positive: int | None = None
    model_location: str | None = None


def new_run_id() -> str:
    return uuid.uuid4().hex


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_run(spark: SparkSession, run_log_uri: str, record: RunRecord) -> None:
    """Append one run to the log; earlier rows are never rewritten."""
    row = (
        record.run_id,
        record.experiment,
        int(record.n_estimators),
        int(record.max_depth),
        None if record.accuracy is None else float(record.accuracy),
        record.started_at,
        record.n_train,
        record.n_test,
        record.n_test_positive,
        record.model_location,
    )
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(run_log_uri)


def read_run_log(spark: SparkSession, run_log_uri: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_uri)


# What every stored model returns per input row.
OUTPUT_SCHEMA = StructType(
    [StructField("prediction", IntegerType(), False), StructField("return_probability", DoubleType(), False)]
)


def _save_one(model: PipelineModel, uri: str, input_schema: StructType, example: DataFrame | None) -> None:
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(uri)
    fs.write_text_file(spark, f"{uri}.schema.json", input_schema.json())
    fs.write_text_file(spark, f"{uri}.output.json", OUTPUT_SCHEMA.json())
    if example is not None:
        example.coalesce(1).write.mode("overwrite").parquet(f"{uri}.example")


def save_model(
    model: PipelineModel,
    root: str,
    run_id: str,
    input_schema: StructType,
    example: DataFrame | None = None,
    current: bool = True,
) -> str:
    """Store the run's own copy and, if ``current``, make it the current model; return where to load it.

    ``input_schema`` is the schema the model accepts and ``example`` a few
    input rows; both are kept beside the copy. Until the switch, and if the job
    stops before it, readers find the earlier model with its own schema.
    """
    if example is not None:
        example = example.cache()
    try:
        _save_one(model, f"{root}/runs/{run_id}", input_schema, example)
    finally:
        if example is not None:
            example.unpersist()
    return make_current(root, f"{root}/runs/{run_id}") if current else f"{root}/runs/{run_id}"


def make_current(root: str, location: str) -> str:
    """Point ``current`` to a stored model in one step, so that readers find one whole model; return it."""
    fs.replace_text_file(SparkSession.getActiveSession(), f"{root}/current", location)
    return f"{root}/current"


def model_location(spark: SparkSession, uri: str) -> str:
    """Where a model's files are: ``uri`` itself, or what it points to."""
    return fs.read_text_file(spark, uri) if fs.is_file(spark, uri) else uri


def load_model(uri: str) -> PipelineModel:
    """Load a stored model (by default a model root's ``current``)."""
    return PipelineModel.load(model_location(SparkSession.getActiveSession(), uri))


def load_input_schema(spark: SparkSession, uri: str) -> StructType | None:
    """The input schema stored beside a model, or None when the model has none."""
    uri = model_location(spark, uri)
    if not fs.exists(spark, f"{uri}.schema.json"):
        return None
    return StructType.fromJson(json.loads(fs.read_text_file(spark, f"{uri}.schema.json")))


def load_example(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(f"{model_location(spark, uri)}.example")
