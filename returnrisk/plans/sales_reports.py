"""Named reports over a folder of tables (one ``<name>.parquet`` per table).

Each function takes the session and the table folder and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.operators import baskets, cleaning, features, jumps, recovery, reports, sampling
from returnrisk.operators.features import SALES_FEATURES
from returnrisk.plans import jobs
from returnrisk.session import work_dir
from returnrisk.sources.parquet import write_parquet
from returnrisk.sources.tables import CATALOGUE, CSV_LINES, REQUESTS, SALES, read_table


def sales(spark: SparkSession, tables: str) -> DataFrame:
    """The raw sales table of a table folder."""
    return read_table(spark, tables, SALES)


def cleaned_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows with no null and no NaN in any column."""
    return cleaning.drop_incomplete_rows(sales(spark, tables))


def drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows with no null and no NaN in any column."""
    return cleaned_sales(spark, tables)


def quarantine_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows that cleaning drops, with their missing columns, stored beside the cleaned table."""
    root = work_dir(spark, "cleaning")
    _, quarantine = jobs.clean_with_quarantine(spark, sales(spark, tables), f"{root}/cleaned", f"{root}/quarantine")
    return spark.read.parquet(quarantine)


def column_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per column of the raw sales table."""
    return cleaning.column_null_profile(sales(spark, tables))


def dedupe_sales(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sale_id."""
    return cleaning.dedupe(sales(spark, tables), ["sale_id"])


def duplicate_sales_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sale ids delivered more than once."""
    return cleaning.duplicate_keys(sales(spark, tables), "sale_id")


def duplicate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests sent more than once, with the first arrival time."""
    return (
        read_table(spark, tables, REQUESTS)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"))
        .where(F.col("copies") > 1)
    )


def derive_return_label(spark: SparkSession, tables: str) -> DataFrame:
    """``(sale_id, y)`` for every raw sales row."""
    return features.derive_return_label(sales(spark, tables).select("sale_id", "refunded_item_count"))


def select_features(spark: SparkSession, tables: str) -> DataFrame:
    """Key, the ten features and the label source of cleaned sales."""
    return features.select_features(cleaned_sales(spark, tables), SALES_FEATURES, keys=["sale_id"])


def fit_category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency-ranked dictionaries of category and version over cleaned sales, stored for scoring."""
    target = f"{work_dir(spark, 'dictionary')}/dictionary"
    write_parquet(features.fit_category_dictionary(cleaned_sales(spark, tables), SALES_FEATURES.categorical), target)
    return spark.read.parquet(target)


def feature_rows(spark: SparkSession, tables: str, spec=SALES_FEATURES) -> DataFrame:
    """Labelled, encoded cleaned sales with ``sale_id`` kept as key."""
    return features.encode_feature_table(cleaned_sales(spark, tables), spec, keys=["sale_id"])


def apply_category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned sales with category and version replaced by their indexes."""
    rows = cleaned_sales(spark, tables).select("sale_id", "category", "version")
    dictionary = features.fit_category_dictionary(rows, SALES_FEATURES.categorical)
    return features.encode_categories(rows, dictionary, SALES_FEATURES.categorical)


def build_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the model-ready table (and its dictionaries); read it back."""
    root = work_dir(spark, "features")
    out = jobs.build_feature_table(spark, sales(spark, tables), f"{root}/features", f"{root}/dictionary")
    return spark.read.parquet(out)


def purchase_time_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled table with purchase-time features only."""
    return feature_rows(spark, tables, features.PURCHASE_TIME_FEATURES)


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature vector as an array of doubles next to the key and label."""
    return features.assemble_features(feature_rows(spark, tables), SALES_FEATURES, keys=["sale_id"])


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Side of every cleaned sales row by hash of its sale_id."""
    return sampling.train_test_split(cleaned_sales(spark, tables).select("sale_id"), "sale_id")


def train_test_split_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Side of every distinct sale_id with an exact 20% test share."""
    return sampling.exact_test_keys(cleaned_sales(spark, tables), "sale_id")


def input_example(spark: SparkSession, tables: str) -> DataFrame:
    """First five training rows by hash, features only."""
    rows = feature_rows(spark, tables)
    train, _ = sampling.split_sides(rows, "sale_id")
    cols = list(SALES_FEATURES.numeric) + list(SALES_FEATURES.categorical)
    return sampling.first_rows_by_hash(train, "sale_id", cols, 5)


def class_balance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and share per label among cleaned sales."""
    labelled = features.derive_return_label(cleaned_sales(spark, tables).select("refunded_item_count"))
    return reports.class_balance(labelled)


def refund_sign_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per sign of the refunded item count, and how many of them show refunded money: negated counts silently turn returns into non-returns."""
    return reports.refund_sign_audit(sales(spark, tables))


def return_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Share of sales lines returned per category, with case and outer-space variants merged."""
    return reports.return_rate_by_category(sales(spark, tables))


def return_rate_by_version(spark: SparkSession, tables: str) -> DataFrame:
    """Share of sales lines returned per exact product version, ranked among versions with at least 100 lines."""
    return reports.return_rate_by_version(sales(spark, tables))


def monthly_return_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, returns, gross and refunded amounts per calendar month of sale."""
    return reports.monthly_return_trend(sales(spark, tables))


def top_returned_items(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty products with the most items sent back."""
    return reports.top_returned_items(sales(spark, tables))


def buyer_return_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per buyer: lines, returns, items bought and sent back, distinct transactions."""
    return reports.buyer_return_profile(sales(spark, tables))


def refund_cost_per_sale(spark: SparkSession, tables: str) -> DataFrame:
    """What the items sent back of each returned sale cost at the catalogue's list price."""
    return reports.refund_cost(sales(spark, tables), read_table(spark, tables, CATALOGUE))


def kept_together_items(spark: SparkSession, tables: str) -> DataFrame:
    """For each product the five others that buyers most often bought with it and kept."""
    return baskets.kept_together(sales(spark, tables))


def recommend_to_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """For each buyer five new products that go with what they bought and kept."""
    return baskets.recommend_to_buyers(sales(spark, tables), kept_together_items(spark, tables))


def return_rate_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """The day since which a product comes back more often than before, to catch faulty batches."""
    return jumps.return_rate_jumps(sales(spark, tables))


def recover_incomplete_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each sale once, with the missing values filled that other values determine."""
    return recovery.recover_incomplete_sales(sales(spark, tables))


def item_sales_share(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products with the most lines and their share of all lines: the skew distributed work must absorb."""
    return reports.item_sales_share(sales(spark, tables))


def late_arrivals_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per sale month, lines that reached the export only after the month ended."""
    return reports.late_arrivals_by_month(sales(spark, tables))


def approx_distinct_buyers_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per category key, for very large sales data."""
    return reports.approx_distinct_buyers_by_category(sales(spark, tables))


def approx_revenue_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category key."""
    return reports.approx_revenue_quantiles(cleaned_sales(spark, tables))


def normalize_headers(spark: SparkSession, tables: str) -> DataFrame:
    """How each raw header name of the CSV export becomes a column name.

    Reads line 1 of every export file; two raw names that normalize to the
    same name are an error naming both.
    """
    lines = read_table(spark, tables, CSV_LINES)
    normalized = F.regexp_replace(
        F.replace(F.lower(F.btrim("raw_name", F.lit(" \t\r\n\f\u000b"))), F.lit(" "), F.lit("_")), r"[()]", ""
    )
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.posexplode(F.split(F.regexp_replace("line", "\r$", ""), ",")).alias("pos", "raw_name"))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name")
        .withColumn("normalized_name", normalized)
    )
    clashes = (
        headers.groupBy("file_name", "normalized_name")
        .agg(F.sort_array(F.collect_list("raw_name")).alias("raw"))
        .where(F.size("raw") > 1)
        .limit(1)
        .collect()
    )
    if clashes:
        c = clashes[0]
        raise ValueError(f"columns {c['raw'][0]!r} and {c['raw'][1]!r} both normalize to {c['normalized_name']!r}")
    return headers.select("position", "raw_name", "normalized_name").distinct()


def buyer_return_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Buyers banded by lines bought, with each band's return rate and share of all returns."""
    return reports.buyer_return_segments(sales(spark, tables))
