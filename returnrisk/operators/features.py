"""Feature specifications, labelling and frequency-ranked category encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import return_label
from returnrisk.session import cut_lineage

LABEL = "y"
LABEL_SOURCE = "refunded_item_count"
INDEX_SUFFIX = "_idx"

# Largest dictionary that is shipped to every task. Tables are encoded with a
# join beyond it; an indexer model, which holds its dictionary, is refused.
MAX_DICTIONARY_SIZE = 1_000_000


@dataclass(frozen=True)
class FeatureSpec:
    """Names of the numeric and categorical features of a model.

    ``numeric`` keep their values; ``categorical`` are encoded as indexes.
    The feature vector holds the numeric features first, then the encoded
    categorical ones, in the order given.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """Input column names in table order: categorical first, then numeric."""
        return self.categorical + self.numeric

    @property
    def vector_names(self) -> list[str]:
        """Feature names in vector order."""
        return list(self.numeric) + list(self.categorical)


# The ten sales features: two categories and eight amounts and counts.
SALES_FEATURES = FeatureSpec(
    numeric=(
        "final_quantity",
        "total_revenue",
        "price_reductions",
        "refunds",
        "final_revenue",
        "sales_tax",
        "overall_revenue",
        "purchased_item_count",
    ),
    categorical=("category", "version"),
)

# Sales features known when the purchase is made; the others reveal the return.
PURCHASE_TIME_FEATURES = FeatureSpec(
    numeric=("total_revenue", "price_reductions", "purchased_item_count"),
    categorical=("category", "version"),
)

# Request fields used as features; product and customer ids are identifiers.
REQUEST_FEATURES = FeatureSpec(
    numeric=("price", "delivery_time_days", "quantity"),
    categorical=("category", "customer_type", "payment_method"),
)


def select_features(
    df: DataFrame,
    spec: FeatureSpec = SALES_FEATURES,
    keys: Sequence[str] = (),
    label_source: str | None = LABEL_SOURCE,
) -> DataFrame:
    """Keep the key columns, the features and the label source; a missing column is an error."""
    wanted = list(keys) + list(spec.columns) + ([label_source] if label_source else [])
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*wanted)


def derive_return_label(df: DataFrame, source: str = LABEL_SOURCE) -> DataFrame:
    """Append ``y`` (1 when ``source`` > 0, else 0) and drop ``source``."""
    return df.withColumn(LABEL, return_label(source)).drop(source)


def fit_category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each distinct value of each column by frequency, most frequent first.

    Returns ``(column_name, value, row_count, idx)``. Ties go by code-point
    order of the exact string (Spark compares UTF-8 bytes, which is the same
    order). Nulls get no entry. All columns are counted in one pass with
    partial aggregation. The distinct values are sorted by ranges and written
    once; the number of values in the ranges before gives each its index, so no
    task ranks all values of a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    order = ["column_name", F.desc("row_count"), "value"]
    ordered = cut_lineage(counts.repartitionByRange(*order).sortWithinPartitions(*order))
    # Ids follow the order of the rows in a range, without gaps.
    ordered = ordered.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_id"))
    ranges = ordered.groupBy("column_name", "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    # One row for each range and column.
    ranges = F.broadcast(ranges.select("column_name", "_range", (before - F.col("_first")).alias("_shift")))
    idx = (F.col("_id") + F.col("_shift")).cast("double").alias("idx")
    return ordered.join(ranges, ["column_name", "_range"]).select("column_name", "value", "row_count", idx)


def dictionary_labels(dictionary: DataFrame, columns: Sequence[str]) -> list[list[str]] | None:
    """The labels of each column in index order, or None if they are too many to ship to every task."""
    rows = dictionary.select("column_name", "value", "idx").limit(MAX_DICTIONARY_SIZE + 1).collect()
    if len(rows) > MAX_DICTIONARY_SIZE:
        return None
    labels: dict[str, list[tuple[float, str]]] = {c: [] for c in columns}
    for r in rows:
        if r["column_name"] in labels:
            labels[r["column_name"]].append((r["idx"], r["value"]))
    return [[v for _, v in sorted(labels[c])] for c in columns]


def indexer_from_dictionary(
    dictionary: DataFrame,
    columns: Sequence[str],
    handle_invalid: str = "error",
) -> StringIndexerModel:
    """A fitted indexer that maps each value to its dictionary index.

    ``handle_invalid='error'`` fails on a value missing from the dictionary;
    ``'keep'`` maps unseen and null values to the dictionary size.
    The model runs in the JVM with the dictionary shipped to every task.
    """
    labels = dictionary_labels(dictionary, columns)
    if labels is None:
        raise ValueError(f"category dictionary has more than {MAX_DICTIONARY_SIZE} values")
    return _indexer(labels, columns, handle_invalid)


def _indexer(labels: list[list[str]], columns: Sequence[str], handle_invalid: str) -> StringIndexerModel:
    return StringIndexerModel.from_arrays_of_labels(
        labels,
        inputCols=list(columns),
        outputCols=[c + INDEX_SUFFIX for c in columns],
        handleInvalid=handle_invalid,
    )


def replace_with_index(df: DataFrame, indexer: StringIndexerModel, columns: Sequence[str]) -> DataFrame:
    """Apply ``indexer`` and put each index in place of its column as a double.

    The indexer's nominal-attribute metadata is removed so that a forest
    treats the indexes as ordered numbers and a column with more values than
    the split bins still trains.
    """
    out = indexer.transform(df)
    for c in columns:
        out = out.drop(c).withColumnRenamed(c + INDEX_SUFFIX, c).withMetadata(c, {})
    return out


def encode_categories(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put each value's dictionary index in place of the value; a null or unlisted value is an error.

    The dictionary goes to every task if it is small enough and is joined
    otherwise, with the same result.
    """
    labels = dictionary_labels(dictionary, columns)
    if labels is not None:
        return replace_with_index(df, _indexer(labels, columns, "error"), columns).select(*df.columns)
    order = df.columns
    for c in columns:
        codes = dictionary.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("idx").alias("_idx"))
        unlisted = F.raise_error(F.concat(F.lit(f"{c} is not in the dictionary: "), F.coalesce(F.col(c).cast("string"), F.lit("null"))))
        joined = df.join(codes, F.col(c).cast("string") == F.col("_value"), "left")
        df = joined.withColumn(c, F.coalesce("_idx", unlisted.cast("double"))).drop("_value", "_idx")
    return df.select(*order)


def encode_feature_table(
    df: DataFrame,
    spec: FeatureSpec = SALES_FEATURES,
    keys: Sequence[str] = (),
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Labelled, encoded table of cleaned rows.

    Output columns: ``keys``, the numeric features, ``y``, then the encoded
    categorical features. Unless ``dictionary`` is given, the dictionaries
    are fitted on the same rows.
    """
    selected = derive_return_label(select_features(df, spec, keys))
    if dictionary is None:
        dictionary = fit_category_dictionary(selected, spec.categorical)
    encoded = encode_categories(selected, dictionary, spec.categorical)
    return encoded.select(*keys, *spec.numeric, LABEL, *spec.categorical)


def assemble_features(df: DataFrame, spec: FeatureSpec = SALES_FEATURES, keys: Sequence[str] = ()) -> DataFrame:
    """``features`` as an array of doubles in vector order, next to the keys and ``y``."""
    names = list(spec.numeric) + list(spec.categorical)
    vec = F.array(*[F.col(c).cast("double") for c in names])
    return df.select(*keys, vec.alias("features"), F.col(LABEL).cast("int").alias(LABEL))
