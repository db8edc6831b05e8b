"""The training and scoring jobs, each from stored input to stored output.

Every job takes its locations as arguments and honours them. Stages write
Parquet in parallel and mark completion with ``_SUCCESS``, which is what lets
``run_training_job`` resume.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from returnrisk.functions.columns import category_key, epoch_micros
from returnrisk.operators import artifacts, sampling
from returnrisk.operators.cleaning import any_missing, drop_incomplete_rows, quarantine_incomplete_rows
from returnrisk.operators.features import (
    INDEX_SUFFIX,
    LABEL,
    MAX_DICTIONARY_SIZE,
    REQUEST_FEATURES,
    SALES_FEATURES,
    FeatureSpec,
    encode_feature_table,
    fit_category_dictionary,
    indexer_from_dictionary,
)
from returnrisk.operators.outcomes import REQUEST_KEY, request_training_set
from returnrisk.operators.scoring import REQUEST_FIELDS, score_returns
from returnrisk.operators.training import (
    PROBABILITY,
    ForestParams,
    area_under_roc,
    fit_forest,
    holdout_metrics,
    predict,
)
from returnrisk.operators.validation import split_by_validity
from returnrisk.session import cut_lineage
from returnrisk.sources import fs
from returnrisk.sources.csv_files import (
    SALES_CSV_SCHEMA,
    land_files,
    normalized_names,
    parse_csv_lines,
    read_csv_by_name,
    read_csv_lines,
    read_csv_strings,
    read_csv_typed,
)
from returnrisk.sources.parquet import write_parquet

EXPERIMENT = "product-returns-model"
REQUEST_EXPERIMENT = "request-returns-model"
BACKTEST_EXPERIMENT = "request-returns-backtest"
SOURCE_KEY = "source_key"


def ingest_raw(spark: SparkSession, source_uri: str, raw_uri: str) -> str:
    """Land the CSV export files unchanged in a new folder of the raw zone; return that folder.

    Files of earlier landings stay apart, so a source that shrank leaves nothing behind.
    """
    return land_files(spark, source_uri, f"{raw_uri.rstrip('/')}/landed-{uuid.uuid4().hex[:12]}")


def _typed_schema(spark: SparkSession, raw_uri: str, schema: StructType) -> StructType:
    """The schema in the files' header order, checked against the normalized header."""
    header = normalized_names(read_csv_strings(spark, raw_uri, normalize=False).columns)
    types = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in types if n not in header]
    if missing:
        raise ValueError(f"raw export lacks columns: {', '.join(missing)}")
    return StructType([StructField(n, types.get(n, StringType())) for n in header])


def clean_sales_frame(
    spark: SparkSession, raw_uri: str, schema: StructType = SALES_CSV_SCHEMA, with_source_key: bool = False
) -> DataFrame:
    """Typed, name-normalized rows of the raw export with incomplete rows removed.

    With ``with_source_key`` each row also carries ``source_key`` =
    ``file_name:line_no`` of its source line, which keys repeatable splits.
    """
    typed = _typed_schema(spark, raw_uri, schema)
    if with_source_key:
        lines = read_csv_lines(spark, raw_uri)
        keyed = lines.withColumn(
            SOURCE_KEY, F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        )
        rows = parse_csv_lines(keyed, typed, keep=[SOURCE_KEY])
        return rows.where(~_any_missing_except(rows, SOURCE_KEY))
    return drop_incomplete_rows(read_csv_typed(spark, raw_uri, typed))


def _any_missing_except(df: DataFrame, keep: str):
    return any_missing(df.drop(keep))


def clean_sales(
    spark: SparkSession,
    raw_uri: str,
    cleaned_uri: str,
    schema: StructType = SALES_CSV_SCHEMA,
    with_source_key: bool = False,
) -> str:
    """Raw CSV export to the cleaned Parquet table (replacing earlier output); no shuffle."""
    write_parquet(clean_sales_frame(spark, raw_uri, schema, with_source_key), cleaned_uri)
    return cleaned_uri


def build_feature_table(
    spark: SparkSession,
    cleaned: DataFrame,
    features_uri: str,
    dictionary_uri: str,
    spec: FeatureSpec = SALES_FEATURES,
    keys: Sequence[str] = (),
) -> str:
    """Cleaned rows to the labelled, encoded feature table, keeping the dictionaries.

    Writes the dictionaries first and encodes the table with the stored copy.
    """
    rows = drop_incomplete_rows(cleaned)
    labelled_dictionary = fit_category_dictionary(rows, spec.categorical)
    write_parquet(labelled_dictionary, dictionary_uri)
    dictionary = spark.read.parquet(dictionary_uri)
    table = encode_feature_table(rows, spec, keys, dictionary=dictionary)
    write_parquet(table, features_uri)
    return features_uri


def clean_with_quarantine(
    spark: SparkSession, rows: DataFrame, cleaned_uri: str, quarantine_uri: str, keys: Sequence[str] = ("sale_id",)
) -> tuple[str, str]:
    """Write the complete rows and, beside them, the dropped rows with their missing columns.

    Both outputs come from the same input with complementary filters, so their
    row counts add up to the input's.
    """
    write_parquet(drop_incomplete_rows(rows), cleaned_uri)
    write_parquet(quarantine_incomplete_rows(rows, keys), quarantine_uri)
    return cleaned_uri, quarantine_uri


@dataclass(frozen=True)
class TrainingResult:
    run_id: str
    experiment: str
    n_train: int
    n_test: int
    n_test_positive: int
    n_estimators: int
    max_depth: int
    accuracy: float
    majority_share: float
    model_location: str


def _labels_of(indexer: StringIndexerModel | None) -> list[list[str]] | None:
    return None if indexer is None else [list(x) for x in indexer.labelsArray]


def train_and_evaluate(
    spark: SparkSession,
    features: DataFrame,
    key: str,
    model_root: str,
    run_log_uri: str,
    spec: FeatureSpec = SALES_FEATURES,
    params: ForestParams = ForestParams(),
    indexer: StringIndexerModel | None = None,
    experiment: str = EXPERIMENT,
) -> TrainingResult:
    """Split by key hash, fit, evaluate on the test side, store the model and log the run.

    ``features`` holds ``key``, the numeric features, ``y`` and the
    categorical features as indexes. When ``indexer`` is given the stored
    model starts with it and accepts raw category strings. The model is
    stored as the run's own copy and as the current model, with its input
    schema and five example rows.
    """
    run_id = artifacts.new_run_id()
    started = artifacts.utc_now()
    prepared = features
    for c in spec.categorical:
        prepared = prepared.withColumnRenamed(c, c + INDEX_SUFFIX)
    # Fit, evaluation, counts and example rows each re-read these rows; they
    # come from a scan (stored features or cleaned rows with a shipped
    # dictionary), which is cheaper to repeat than to hold the table in memory.
    return _train_and_evaluate(
        spark, prepared, key, model_root, run_log_uri, spec, params, indexer, experiment, run_id, started
    )


def _train_and_evaluate(
    spark, prepared, key, model_root, run_log_uri, spec, params, indexer, experiment, run_id, started
) -> TrainingResult:
    train, test = sampling.split_sides(prepared, key, params.seed)
    core = fit_forest(train, spec, params)
    metrics = holdout_metrics(predict(core, test, keep=[key, LABEL])).first()
    n_train = train.count()
    model = PipelineModel(stages=[indexer] + list(core.stages)) if indexer is not None else core

    example_cols = [c for c in spec.numeric] + [c + INDEX_SUFFIX for c in spec.categorical]
    example = sampling.first_rows_by_hash(train, key, example_cols, 5, params.seed).drop("position")
    if indexer is not None:
        labels = _labels_of(indexer)
        rows = example.collect()
        decoded = []
        for r in rows:
            values = [r[c] for c in spec.numeric]
            for i, c in enumerate(spec.categorical):
                idx = int(r[c + INDEX_SUFFIX])
                values.append(labels[i][idx] if idx < len(labels[i]) else None)
            decoded.append(tuple(values))
        in_schema = StructType(
            [train.schema[c] for c in spec.numeric] + [StructField(c, StringType()) for c in spec.categorical]
        )
        example = spark.createDataFrame(decoded, in_schema)
    else:
        in_schema = StructType([train.schema[c] for c in example_cols])
    location = artifacts.save_model(model, model_root, run_id, in_schema, example)
    artifacts.append_run(
        spark,
        run_log_uri,
        artifacts.RunRecord(
            run_id=run_id,
            experiment=experiment,
            n_estimators=params.num_trees,
            max_depth=params.max_depth,
            accuracy=metrics["accuracy"],
            started_at=started,
            n_train=n_train,
            n_test=metrics["n_test"],
            n_test_positive=metrics["n_positive"],
            model_location=f"{model_root}/runs/{run_id}",
        ),
    )
    return TrainingResult(
        run_id=run_id,
        experiment=experiment,
        n_train=n_train,
        n_test=metrics["n_test"],
        n_test_positive=metrics["n_positive"],
        n_estimators=params.num_trees,
        max_depth=params.max_depth,
        accuracy=float(metrics["accuracy"]),
        majority_share=float(metrics["majority_share"]),
        model_location=location,
    )


@dataclass(frozen=True)
class TrainingLocations:
    """Where each stage of the training job keeps its output."""

    raw: str
    cleaned: str
    features: str
    dictionary: str
    models: str
    run_log: str

    @classmethod
    def under(cls, root: str) -> "TrainingLocations":
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            cleaned=f"{root}/cleaned",
            features=f"{root}/features",
            dictionary=f"{root}/dictionary",
            models=f"{root}/models",
            run_log=f"{root}/runs",
        )


def _stage(spark: SparkSession, uri: str, made_from: str, build: Callable[[], object]) -> str:
    """Reuse a stage's output if it is complete and made from ``made_from``, else build it; return its token.

    The marker beside the output names what it was made from. It is emptied
    before a build and written after it, so a stop in between, even one between
    two tables of a stage, leaves nothing that looks finished. A rebuilt stage
    has a new token, which makes all later stages stale.
    """
    marker = f"{uri}.built.json"
    known = json.loads(fs.read_text_file(spark, marker)) if fs.exists(spark, marker) else {}
    if known.get("made_from") == made_from and fs.is_complete(spark, uri):
        return known["token"]
    fs.write_text_file(spark, marker, "{}")
    build()
    token = uuid.uuid4().hex
    fs.write_text_file(spark, marker, json.dumps({"made_from": made_from, "token": token}))
    return token


def land_and_clean(spark: SparkSession, source_uri: str, locations: TrainingLocations, force: bool = False) -> str:
    """The first stages of the training job: land the source files once, then clean them; return the token."""
    marker = f"{locations.raw}.landed"
    raw = "" if force or not fs.exists(spark, marker) else fs.read_text_file(spark, marker)
    if not raw:
        raw = ingest_raw(spark, source_uri, locations.raw)
        fs.write_text_file(spark, marker, raw)
    clean = lambda: write_parquet(clean_sales_frame(spark, raw, with_source_key=True), locations.cleaned)
    return _stage(spark, locations.cleaned, raw, clean)


def run_training_job(
    spark: SparkSession,
    source_uri: str,
    locations: TrainingLocations,
    params: ForestParams = ForestParams(),
    force: bool = False,
) -> dict:
    """Source CSV files to a stored, evaluated model: land, clean, build features, train.

    Each stage reads what the previous one wrote. A complete stage is reused if
    its input is still the one that it was made from; the model is reused if
    also the tree settings are. ``force`` lands the source anew and so rebuilds
    everything. The split key is the source position ``file_name:line_no`` of
    each row.
    """
    cleaned = land_and_clean(spark, source_uri, locations, force)
    made = _stage(
        spark, locations.features, cleaned,
        lambda: build_feature_table(
            spark, spark.read.parquet(locations.cleaned), locations.features, locations.dictionary,
            SALES_FEATURES, keys=[SOURCE_KEY],
        ),
    )
    result_file, settings = f"{locations.models}/last_run.json", f"{made} {params}"
    if fs.exists(spark, result_file):
        last = json.loads(fs.read_text_file(spark, result_file))
        if last.pop("made_from", None) == settings:
            return last
    features = spark.read.parquet(locations.features)
    dictionary = spark.read.parquet(locations.dictionary)
    indexer = indexer_from_dictionary(dictionary, SALES_FEATURES.categorical, "keep")
    result = train_and_evaluate(
        spark, features, SOURCE_KEY, locations.models, locations.run_log, SALES_FEATURES, params, indexer
    )
    out = {
        "n_clean": spark.read.parquet(locations.cleaned).count(),
        "n_train": result.n_train,
        "n_test": result.n_test,
        "accuracy": result.accuracy,
        "model_location": result.model_location,
    }
    fs.write_text_file(spark, result_file, json.dumps(out | {"made_from": settings}))
    return out


def request_rows(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Labelled request rows: distinct requests with their valid outcome as ``y``."""
    return request_training_set(requests, outcomes, REQUEST_FIELDS)


def fit_request_model(
    labelled: DataFrame,
    params: ForestParams = ForestParams(),
    spec: FeatureSpec = REQUEST_FEATURES,
) -> PipelineModel:
    """Fit a request model whose first stage encodes categories seen in ``labelled``.

    Dictionaries come from the training rows only; unseen and null values map
    to one extra index, so any request can be scored.
    """
    # What a model can carry: rarer values than these count as unseen, here and when scoring.
    frequent = F.col("idx") < MAX_DICTIONARY_SIZE // len(spec.categorical)
    dictionary = fit_category_dictionary(labelled, spec.categorical).where(frequent)
    indexer = indexer_from_dictionary(dictionary, spec.categorical, "keep")
    encoded = indexer.transform(labelled)
    for c in spec.categorical:
        encoded = encoded.withMetadata(c + INDEX_SUFFIX, {})
    core = fit_forest(encoded, spec, params)
    return PipelineModel(stages=[indexer] + list(core.stages))


def train_request_model(
    spark: SparkSession,
    requests: DataFrame,
    outcomes: DataFrame,
    model_root: str,
    run_log_uri: str,
    params: ForestParams = ForestParams(),
    make_current: bool = True,
) -> tuple[PipelineModel, dict]:
    """Train, evaluate and store a return model on the request schema.

    Rows are distinct requests with an outcome; the test side is chosen by
    hash of ``request_id``. The stored model takes the eight request fields.
    It replaces the current one unless ``make_current`` is false; then
    :func:`artifacts.make_current` can do so later.
    """
    run_id = artifacts.new_run_id()
    started = artifacts.utc_now()
    # The labelled rows come from two shuffles and a join; written once, the
    # fit, evaluation and example rows read the files.
    labelled = cut_lineage(request_rows(requests, outcomes))
    train, test = sampling.split_sides(labelled, REQUEST_KEY, params.seed)
    model = fit_request_model(train, params)
    metrics = holdout_metrics(predict(model, test, keep=[REQUEST_KEY, LABEL])).first()
    n_train = train.count()
    example = sampling.first_rows_by_hash(train, REQUEST_KEY, REQUEST_FIELDS, 5, params.seed).drop("position")
    schema = StructType([labelled.schema[c] for c in REQUEST_FIELDS])
    location = artifacts.save_model(model, model_root, run_id, schema, example, make_current)
    artifacts.append_run(
        spark,
        run_log_uri,
        artifacts.RunRecord(
            run_id=run_id,
            experiment=REQUEST_EXPERIMENT,
            n_estimators=params.num_trees,
            max_depth=params.max_depth,
            accuracy=metrics["accuracy"],
            started_at=started,
            n_train=n_train,
            n_test=metrics["n_test"],
            n_test_positive=metrics["n_positive"],
            model_location=f"{model_root}/runs/{run_id}",
        ),
    )
    return model, {
        "n_train": n_train,
        "n_test": metrics["n_test"],
        "n_test_positive": metrics["n_positive"],
        "accuracy": float(metrics["accuracy"]),
        "majority_share": float(metrics["majority_share"]),
        "model_location": location,
    }


def requests_with_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each distinct request that has an outcome, with ``_made`` and all its observations in ``_seen``.

    What was known of the request at any moment follows from the row itself;
    see :func:`outcome_known_at`.
    """
    made = epoch_micros("requested_at").alias("_made")
    quarter = F.trunc(F.to_date("requested_at"), "quarter").alias("quarter_start")
    once = requests.select(REQUEST_KEY, *REQUEST_FIELDS, made, quarter).distinct()
    observation = F.struct(epoch_micros("observed_at").alias("at"), "source", F.col("returned").cast("int").alias("returned"))
    seen = outcomes.groupBy(REQUEST_KEY).agg(F.collect_set(observation).alias("_seen"))
    return once.join(seen, REQUEST_KEY)


def outcome_known_at(moment: int | None = None) -> Column:
    """``returned`` of the latest observation before ``moment`` (microseconds), or of all; null if there is none."""
    known = F.col("_seen") if moment is None else F.filter("_seen", lambda o: o["at"] < moment)
    rank = lambda o: F.struct((-o["at"]).alias("at"), o["source"].alias("source"), (-o["returned"]).alias("returned"))
    return -F.array_min(F.transform(known, rank))["returned"]


def backtest_request_model(
    spark: SparkSession, requests: DataFrame, outcomes: DataFrame, run_log_uri: str, params: ForestParams = ForestParams()
) -> list[dict]:
    """Per quarter, how a request model does that knows only what was known when the quarter began.

    It learns from earlier requests by the outcomes observed until then, and is
    tested on the quarter's requests by their valid outcomes. One result per
    quarter with tested requests: ``quarter_start``, ``n_train``, ``n_test``,
    ``n_test_positive``, ``accuracy`` and ``auc``. The last two are None
    where the training rows lack a class, and ``auc`` also where the tested
    ones do. Each quarter with a model appends a run to the log.
    """
    # Joined once; every quarter then only scans and filters these rows.
    rows = cut_lineage(requests_with_outcomes(requests, outcomes))
    tested = rows.withColumn(LABEL, outcome_known_at())
    counts = tested.groupBy("quarter_start").agg(F.count("*").alias("n"), F.sum(LABEL).alias("positive"))
    results = []
    for quarter in sorted(counts.collect(), key=lambda r: r["quarter_start"]):
        start = quarter["quarter_start"]
        moment = (start - dt.date(1970, 1, 1)).days * 86_400_000_000
        train = rows.where(F.col("_made") < moment).withColumn(LABEL, outcome_known_at(moment)).where(F.col(LABEL).isNotNull())
        classes = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
        result = {
            "quarter_start": start, "n_train": sum(classes.values()), "n_test": quarter["n"],
            "n_test_positive": quarter["positive"], "accuracy": None, "auc": None,
        }
        results.append(result)
        if len(classes) < 2:
            continue
        started = artifacts.utc_now()
        model = fit_request_model(train.select(REQUEST_KEY, *REQUEST_FIELDS, LABEL), params)
        scored = predict(model, tested.where(F.col("quarter_start") == start), keep=[LABEL])
        result["accuracy"] = holdout_metrics(scored).first()["accuracy"]
        if 0 < quarter["positive"] < quarter["n"]:
            result["auc"] = area_under_roc(scored)
        record = artifacts.RunRecord(
            run_id=artifacts.new_run_id(), experiment=BACKTEST_EXPERIMENT, n_estimators=params.num_trees,
            max_depth=params.max_depth, accuracy=result["accuracy"], started_at=started, n_train=result["n_train"],
            n_test=result["n_test"], n_test_positive=result["n_test_positive"],
        )
        artifacts.append_run(spark, run_log_uri, record)
    return results


def forecast_returned_items(
    requests: DataFrame, outcomes: DataFrame, model_uri: str, forecast_uri: str
) -> str:
    """Write how many items are expected back per product from requests without an outcome yet.

    The stored model gives each such request its return probability, and a
    return brings all of its items back; a missing or negative quantity counts
    as none. Requests without a product share one row.
    """
    waiting = requests.select(REQUEST_KEY, *REQUEST_FIELDS).distinct()
    waiting = waiting.join(outcomes.select(REQUEST_KEY), REQUEST_KEY, "left_anti")
    scored = predict(artifacts.load_model(model_uri), waiting, keep=["product_id", "quantity"])
    items = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long")
    forecast = scored.groupBy("product_id").agg(
        F.count("*").alias("open_requests"), F.sum(items).alias("open_items"),
        F.sum(items * F.col(PROBABILITY)).alias("expected_items"),
    )
    return write_parquet(forecast, forecast_uri)


def forecast_returns_by_delivery_time(requests: DataFrame, model_uri: str, forecast_uri: str, days: int = 21) -> str:
    """Write how many purchases would come back per category if 1 to ``days`` days were promised for all.

    The stored model scores each distinct request once for every delivery time,
    its other fields as they are. Scoring and adding up need no shuffle of the
    requests beyond the one that removes copies.
    """
    asked = requests.select(REQUEST_KEY, *REQUEST_FIELDS).distinct()
    supposed = asked.withColumn("delivery_time_days", F.explode(F.sequence(F.lit(1), F.lit(days))))
    scored = predict(artifacts.load_model(model_uri), supposed, keep=["category", "delivery_time_days"])
    forecast = scored.groupBy(category_key("category").alias("category_key"), "delivery_time_days").agg(
        F.count("*").alias("requests"), F.sum(PROBABILITY).alias("expected_returns")
    )
    return write_parquet(forecast, forecast_uri)


def merge_exports(spark: SparkSession, source_uri: str, merged_uri: str) -> str:
    """Write all export files below a folder as one table, columns matched by name."""
    return write_parquet(read_csv_by_name(spark, source_uri), merged_uri)


def set_faulty_requests_aside(requests: DataFrame, valid_uri: str, faulty_uri: str) -> tuple[str, str]:
    """Write each distinct request either to the valid ones, unchanged, or with its faults to the others."""
    valid, faulty = split_by_validity(requests.distinct())
    return write_parquet(valid, valid_uri), write_parquet(faulty, faulty_uri)


def batch_score_requests(
    spark: SparkSession,
    requests: DataFrame,
    model_uri: str,
    predictions_uri: str,
    carried: Sequence[str] = ("requested_at", "received_at"),
) -> str:
    """Score every request row with the stored model (loaded once) and write the predictions.

    Rows must carry exactly the fields of the model's stored input schema
    (plus ``request_id`` and the carried columns).
    """
    model = artifacts.load_model(model_uri)
    schema = artifacts.load_input_schema(spark, model_uri)
    scored = score_returns(model, requests, keys=[REQUEST_KEY], carried=carried, schema=schema)
    write_parquet(scored, predictions_uri)
    return predictions_uri
