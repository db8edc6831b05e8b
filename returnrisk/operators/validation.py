"""Checking scoring requests against the rules of the domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from returnrisk.operators.scoring import REQUEST_SCHEMA

MISSING, OUT_OF_RANGE = "missing", "out_of_range"
FAULTS = "faults"

# What a value that is there must also fulfil.
RANGES = {
    "price": "price > 0 AND price < double('Infinity')",
    "quantity": "quantity >= 1",
    "delivery_time_days": "delivery_time_days >= 0",
}


def field_faults() -> Column:
    """The faulty fields of a request as an array of ``field`` and ``fault``; empty for a valid one."""
    faults = []
    for field in REQUEST_SCHEMA.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            missing = value.isNull() | ~value.rlike(r"[^\s\u0085\p{Z}]")
        else:
            missing = value.isNull() | F.isnan(value.cast("double"))
        fault = F.when(missing, MISSING)
        if field.name in RANGES:
            fault = fault.when(~F.expr(RANGES[field.name]), OUT_OF_RANGE)
        faults.append(F.when(fault.isNotNull(), F.struct(F.lit(field.name).alias("field"), fault.alias("fault"))))
    return F.array_compact(F.array(*faults))


def split_by_validity(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid requests with their values unchanged, and the others with their ``faults``.

    All eight fields are required: null, NaN and blank texts are ``missing``.
    A price must be a finite number above 0, a quantity at least 1 and delivery
    days at least 0, else the field is ``out_of_range``.
    """
    checked = requests.withColumn(FAULTS, field_faults())
    faulty = F.size(FAULTS) > 0
    return checked.where(~faulty).drop(FAULTS), checked.where(faulty)
