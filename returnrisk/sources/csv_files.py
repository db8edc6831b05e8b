"""Reading and landing the raw CSV sales export.

The export is a set of CSV files with one header line each. Fields follow
RFC 4180 quoting (a doubled quote inside a quoted field is one quote), empty
fields are missing, and lines may end with a carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from returnrisk.sources import fs
from returnrisk.sources.raw_zone import decoded_path, first_lines, list_source, name_within, transfer_files

# Reader options shared by every read of the export: header line, RFC 4180
# quote escaping, values kept with their outer spaces, only empty fields null.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    "dateFormat": "yyyy-MM-dd",
}

# Typed schema of the cleaned export, by normalized column name and in file order:
# dates are dates, counts int, identifiers bigint, money double, the rest strings.
SALES_CSV_SCHEMA = StructType(
    [
        StructField("item_name", StringType()),
        StructField("category", StringType()),
        StructField("version", StringType()),
        StructField("item_code", StringType()),
        StructField("item_id_sku", LongType()),
        StructField("buyer_id", LongType()),
        StructField("transaction_id", StringType()),
        StructField("date", DateType()),
        StructField("final_quantity", IntegerType()),
        StructField("total_revenue", DoubleType()),
        StructField("price_reductions", DoubleType()),
        StructField("refunds", DoubleType()),
        StructField("final_revenue", DoubleType()),
        StructField("sales_tax", DoubleType()),
        StructField("overall_revenue", DoubleType()),
        StructField("refunded_item_count", IntegerType()),
        StructField("purchased_item_count", IntegerType()),
    ]
)


def normalize_column_name(name: str) -> str:
    """Trim, lower-case, each space to ``_``, ``(`` and ``)`` deleted.

    Runs of spaces are not collapsed and other punctuation stays:
    ``" Product ID "`` → ``product_id``, ``"A  B"`` → ``a__b``,
    ``"Net-Total"`` → ``net-total``.
    """
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalize a header; two names that normalize alike are an error naming both."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        new = normalize_column_name(raw)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}"
            )
        seen[new] = raw
        out.append(new)
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name in one projection."""
    return df.toDF(*normalized_names(df.columns))


def _reader(spark: SparkSession):
    reader = spark.read
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader


def read_csv_strings(spark: SparkSession, uri: str | Sequence[str], normalize: bool = True) -> DataFrame:
    """Read CSV files with a header, every column a string, values unchanged."""
    df = _reader(spark).option("inferSchema", "false").csv(uri)
    return normalize_headers(df) if normalize else df


def read_csv_by_name(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files whose headers differ as one table, every column a string.

    Columns are matched by normalized name, never by position; one that a
    file lacks is null in its rows. They come in the order of the first file, by
    name, followed by what later ones add. Files with the same header are
    read together, so the number of scans is that of the headers ever in use.
    """
    files = first_lines(list_source(spark, uri)).where(F.btrim("first_line") != "")
    formats = files.groupBy("first_line").agg(F.min("file_name").alias("_first"), F.collect_list("source").alias("paths"))
    found = sorted(formats.select("_first", "paths").collect())
    if not found:
        raise FileNotFoundError(f"{uri} holds no file with a header")
    tables = [read_csv_strings(spark, row["paths"]) for row in found]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)


def _column_type(inferred: DataType) -> DataType:
    """Integers beyond 64 bits are double; what is neither number nor date stays text as written."""
    if isinstance(inferred, DecimalType):
        return DoubleType()
    return inferred if isinstance(inferred, (IntegerType, LongType, DoubleType, DateType)) else StringType()


def read_csv_inferred(spark: SparkSession, uri: str | Sequence[str], normalize: bool = True) -> DataFrame:
    """Read CSV files with a header and a type inferred per column from all values.

    Inference is an extra full pass over the files; prefer
    :func:`read_csv_typed` with a known schema on large inputs.
    """
    reader = _reader(spark).option("inferSchema", "true").option("samplingRatio", "1.0").option("preferDate", "true")
    inferred = reader.csv(uri).schema
    fields = [StructField(f.name, _column_type(f.dataType)) for f in inferred]
    df = _reader(spark).option("enforceSchema", "true").schema(StructType(fields)).csv(uri)
    return normalize_headers(df) if normalize else df


def read_csv_typed(
    spark: SparkSession, uri: str | Sequence[str], schema: StructType = SALES_CSV_SCHEMA
) -> DataFrame:
    """Read CSV files with a header against a known schema (no inference pass).

    The schema fields are matched by position; a value that does not parse in
    its type becomes null.
    """
    return _reader(spark).option("enforceSchema", "true").schema(schema).csv(uri)


def ddl(schema: StructType) -> str:
    """DDL text of a flat schema, names quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def land_files(spark: SparkSession, source_uri: str, raw_uri: str, copies_per_task: int = 8) -> str:
    """Copy every file under ``source_uri`` to ``raw_uri`` byte for byte, keeping relative names.

    The copies run in parallel on the executors, so only the list of files
    passes through the driver. A missing source is an error and nothing is
    written. Returns the landed location.
    """
    dst_root = fs.qualified(spark, raw_uri).rstrip("/") + "/"
    listing = list_source(spark, source_uri)
    n = listing.count()
    copied = transfer_files(listing.withColumn("target", F.concat(F.lit(dst_root), "file_name")), copies_per_task).count()
    if copied != n:
        raise RuntimeError(f"landed {copied} of {n} files from {source_uri}")
    fs.write_text_file(spark, f"{dst_root}{fs.SUCCESS_MARKER}", "")
    return raw_uri


def read_csv_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Each line of each CSV file under ``uri`` with its position.

    Returns ``file_name`` (path relative to ``uri``), ``line_no`` (from 1)
    and ``line`` without its line end. A large file is read in blocks by
    several tasks: the lines of each block are counted first, and the counts of
    the blocks before it give the position of its first line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(uri)
    # Ids follow the order of the lines in a block, without gaps.
    lines = lines.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", "\r$", "").alias("line"),
    )
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    # One row for each file or block of it, so the list is small beside the lines.
    blocks = F.broadcast(blocks.select("_path", "_block", (before + 1 - F.col("_first")).alias("_shift")))
    name = name_within(decoded_path(F.col("_path")), fs.qualified(spark, uri))
    return lines.join(blocks, ["_path", "_block"]).select(
        name.alias("file_name"), (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )


def parse_csv_lines(lines: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse data lines (every line but each file's first) against ``schema``.

    Uses the same quoting rules as the file readers; a field that does not
    parse in its type, or is missing from a short line, becomes null.
    """
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "recursiveFileLookup")}
    parsed = lines.where(F.col("line_no") > 1).select(
        *keep, F.from_csv(F.col("line"), ddl(schema), options).alias("_r")
    )
    return parsed.select(*keep, *[F.col(f"_r.`{f.name}`").alias(f.name) for f in schema.fields])
