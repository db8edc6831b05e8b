"""Request validation and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from returnrisk.operators.training import PROBABILITY, class_one_probability

# The eight fields of a scoring request, in order.
REQUEST_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("customer_id", StringType()),
        StructField("customer_type", StringType()),
        StructField("delivery_time_days", IntegerType()),
        StructField("payment_method", StringType()),
        StructField("quantity", IntegerType()),
    ]
)
REQUEST_FIELDS = [f.name for f in REQUEST_SCHEMA.fields]
IDENTIFIERS = ("product_id", "customer_id")

PREDICTION_COLUMNS = ["product_id", "customer_id", PROBABILITY]


def _keeps_values(given: DataType, wanted: DataType) -> bool:
    """True if numbers of type ``given`` are the same as ``wanted``; an integer out of range fails in the cast."""
    if isinstance(wanted, DoubleType):
        return isinstance(given, (ByteType, ShortType, IntegerType, FloatType))
    return isinstance(given, IntegralType) and isinstance(wanted, IntegralType)


def conform_requests(
    df: DataFrame,
    keys: Sequence[str] = ("request_id",),
    carried: Sequence[str] = (),
    schema: StructType = REQUEST_SCHEMA,
) -> DataFrame:
    """Check that rows carry exactly the request fields, then order and type them.

    Fields may come in any order. A missing field, a column that is neither a
    field nor a declared key or carried column, or a field of another type is
    an error naming it; numbers may change their type only if no value changes.
    Values are unchanged; the output is keys, fields, carried columns.
    """
    fields = [f.name for f in schema.fields]
    present = set(df.columns)
    missing = [c for c in list(keys) + fields + list(carried) if c not in present]
    if missing:
        raise ValueError(f"missing request columns: {', '.join(missing)}")
    allowed = set(keys) | set(fields) | set(carried)
    extra = [c for c in df.columns if c not in allowed]
    if extra:
        raise ValueError(f"undeclared request columns: {', '.join(extra)}")
    wrong = [
        f"{f.name} ({df.schema[f.name].dataType.simpleString()}, expected {f.dataType.simpleString()})"
        for f in schema.fields
        if df.schema[f.name].dataType != f.dataType
        and not _keeps_values(df.schema[f.name].dataType, f.dataType)
    ]
    if wrong:
        raise ValueError(f"request columns of the wrong type: {', '.join(wrong)}")
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*keys, *typed, *carried)


def score_returns(
    model: PipelineModel,
    requests: DataFrame,
    keys: Sequence[str] = ("request_id",),
    carried: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Class-1 probability for every request row, repeats kept.

    Rows are first checked against ``schema`` (the model's stored input
    schema; the request fields by default). Output: keys, ``product_id``,
    ``customer_id``, ``return_probability``. The model runs in the JVM on
    every partition; nothing is collected.
    """
    conformed = conform_requests(requests, keys, carried, schema or REQUEST_SCHEMA)
    scored = model.transform(conformed)
    return scored.select(*keys, *IDENTIFIERS, class_one_probability().alias(PROBABILITY))


Predictor = Callable[[pd.DataFrame], pd.Series]


def score_with_predictor(
    requests: DataFrame,
    predictor: Column | Predictor,
    keys: Sequence[str] = ("request_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Score requests with a user-supplied predictor; its value passes through unchecked.

    ``predictor`` is either a Column expression over the request fields (runs
    in the JVM), or a function from a pandas DataFrame of request fields to a
    Series of probabilities, run on the executors in Arrow batches.
    """
    conformed = conform_requests(requests, keys, carried)
    if isinstance(predictor, Column):
        value = predictor
    else:
        fn = predictor

        @F.pandas_udf(DoubleType())
        def _batch(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(fn(rows), index=rows.index, dtype="float64")

        value = _batch(F.struct(*[F.col(c) for c in REQUEST_FIELDS]))
    return conformed.select(*keys, *IDENTIFIERS, value.cast("double").alias(PROBABILITY))
