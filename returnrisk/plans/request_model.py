"""Named reports on scoring requests: outcomes, labelled rows, the request model and scores.

The request model is trained on distinct requests with their valid outcome,
with the test side chosen by hash of ``request_id``; its first stage encodes
the request categories, so stored requests are scored as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from returnrisk.functions.columns import category_key, epoch_micros
from returnrisk.operators import artifacts, categories, history, monitoring, outcomes, sampling, scoring, training
from returnrisk.operators.features import LABEL, fit_category_dictionary, indexer_from_dictionary
from returnrisk.operators.outcomes import REQUEST_KEY
from returnrisk.operators.training import ForestParams
from returnrisk.plans import jobs
from returnrisk.plans.sales_reports import cleaned_sales, sales
from returnrisk.session import cut_lineage, work_dir
from returnrisk.sources.parquet import write_parquet
from returnrisk.sources.tables import CATEGORY_NAMES, OUTCOMES, REQUESTS, SCORES, read_table

# Forest of the request model: 100 trees, seed 42; depth 5, since the request
# fields carry a simple signal and deeper trees fit noise.
REQUEST_FOREST = ForestParams(num_trees=100, max_depth=5, seed=42)
CARRIED = ("requested_at", "received_at")


def requests(spark: SparkSession, tables: str) -> DataFrame:
    """The scoring requests table of a table folder."""
    return read_table(spark, tables, REQUESTS)


def outcome_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The outcome feed (with later corrections) of a table folder."""
    return read_table(spark, tables, OUTCOMES)


def latest_request_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """The valid outcome of each request and its number of outcome rows."""
    return outcomes.latest_outcome(outcome_feed(spark, tables))


def request_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct requests with an outcome, labelled by it."""
    return jobs.request_rows(requests(spark, tables), outcome_feed(spark, tables))


def conform_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests checked for exactly the eight fields, with key and times passed through."""
    return scoring.conform_requests(requests(spark, tables), keys=[REQUEST_KEY], carried=CARRIED)


def _rate_by(labelled: DataFrame, *groups: str) -> DataFrame:
    return (
        labelled.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col(LABEL) == 1).alias("returned"))
        .withColumn("return_rate", F.try_divide(F.col("returned").cast("double"), F.col("requests").cast("double")))
    )


def return_rate_by_delivery_time(spark: SparkSession, tables: str) -> DataFrame:
    """Observed return rate of distinct requests per promised delivery time."""
    return _rate_by(request_training_set(spark, tables), "delivery_time_days")


def return_rate_by_customer_type(spark: SparkSession, tables: str) -> DataFrame:
    """Observed return rate per customer type and payment method, as stored."""
    return _rate_by(request_training_set(spark, tables), "customer_type", "payment_method")


def unseen_request_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Request category values (null included) that cleaned sales never show, with request counts."""
    known = cleaned_sales(spark, tables).select("category").distinct()
    counts = requests(spark, tables).groupBy("category").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(known, "category", "left_anti")


def category_share_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each category key among distinct sales and among distinct requests."""
    s = sales(spark, tables).select("sale_id", "category").distinct().select(category_key("category").alias("k"))
    r = requests(spark, tables).select(REQUEST_KEY, "category").distinct().select(category_key("category").alias("k"))
    s_total = s.select(F.count(F.lit(1))).scalar()
    r_total = r.select(F.count(F.lit(1))).scalar()
    s_share = s.groupBy("k").agg((F.count(F.lit(1)) / s_total).alias("sales_share"))
    r_share = r.groupBy("k").agg((F.count(F.lit(1)) / r_total).alias("request_share"))
    joined = s_share.alias("s").join(r_share.alias("r"), F.col("s.k").eqNullSafe(F.col("r.k")), "full")
    return joined.select(
        F.coalesce(F.col("s.k"), F.col("r.k")).alias("category_key"),
        F.coalesce(F.col("sales_share"), F.lit(0.0)).cast("double").alias("sales_share"),
        F.coalesce(F.col("request_share"), F.lit(0.0)).cast("double").alias("request_share"),
    ).withColumn("difference", F.col("request_share") - F.col("sales_share"))


def encode_requests_keep_unseen(spark: SparkSession, tables: str) -> DataFrame:
    """Request categories indexed with the sales dictionary; unseen and null get its size."""
    dictionary = fit_category_dictionary(cleaned_sales(spark, tables), ["category"])
    indexer = indexer_from_dictionary(dictionary, ["category"], "keep")
    rows = requests(spark, tables).select(REQUEST_KEY, "category")
    return indexer.transform(rows).select(REQUEST_KEY, "category", F.col("category_idx").cast("double"))


def split_requests(spark: SparkSession, tables: str):
    """Labelled requests split into training and test sides by hash of request_id.

    The joined rows are written once; a fit reads them several times.
    """
    labelled = cut_lineage(request_training_set(spark, tables))
    return sampling.split_sides(labelled, REQUEST_KEY, REQUEST_FOREST.seed)


def fitted_request_model(spark: SparkSession, tables: str, params: ForestParams = REQUEST_FOREST):
    """The request model fitted on the training side, with both sides."""
    train, test = split_requests(spark, tables)
    return jobs.fit_request_model(train, params), train, test


def train_request_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train, evaluate and store the request model; one row of holdout figures."""
    root = work_dir(spark, "request-model")
    _, result = jobs.train_request_model(
        spark, requests(spark, tables), outcome_feed(spark, tables), f"{root}/models", f"{root}/runs", REQUEST_FOREST
    )
    schema = StructType(
        [
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("n_test_positive", LongType()),
            StructField("accuracy", DoubleType()),
            StructField("majority_share", DoubleType()),
        ]
    )
    row = (result["n_train"], result["n_test"], result["n_test_positive"], result["accuracy"], result["majority_share"])
    return spark.createDataFrame([row], schema)


def score_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Return probability for every request row from the request model."""
    model, _, _ = fitted_request_model(spark, tables)
    return scoring.score_returns(model, requests(spark, tables), keys=[REQUEST_KEY], carried=CARRIED)


def batch_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Store the request model, then score all requests with the stored copy and write them."""
    root = work_dir(spark, "batch-score")
    _, result = jobs.train_request_model(
        spark, requests(spark, tables), outcome_feed(spark, tables), f"{root}/models", f"{root}/runs", REQUEST_FOREST
    )
    out = jobs.batch_score_requests(
        spark, requests(spark, tables), result["model_location"], f"{root}/predictions", carried=CARRIED
    )
    return spark.read.parquet(out)


def backtest_request_model(spark: SparkSession, tables: str) -> DataFrame:
    """How the request model does on each quarter's requests when it knows only what was known before."""
    runs = f"{work_dir(spark, 'backtest')}/runs"
    results = jobs.backtest_request_model(spark, requests(spark, tables), outcome_feed(spark, tables), runs, REQUEST_FOREST)
    schema = "quarter_start date, n_train long, n_test long, n_test_positive long, accuracy double, auc double"
    return spark.createDataFrame([tuple(r.values()) for r in results], schema)


def replace_current_model(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities before, during and after a retrained model takes over from the current one.

    The old model knows the outcomes of 2024 only. The new one is stored first
    and becomes current in a step of its own; until then scoring must find the
    old one. Held-out requests are scored by each model as fitted and by what
    is current at the time.
    """
    root = work_dir(spark, "replace-model")
    models, runs = f"{root}/models", f"{root}/runs"
    asked, known = requests(spark, tables), outcome_feed(spark, tables)
    early = known.where(F.col("observed_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    old, _ = jobs.train_request_model(spark, asked, early, models, runs, REQUEST_FOREST)
    new, stored = jobs.train_request_model(spark, asked, known, models, runs, REQUEST_FOREST, make_current=False)
    stopped = artifacts.load_model(f"{models}/current")
    current = artifacts.load_model(artifacts.make_current(models, stored["model_location"]))
    _, scored = split_requests(spark, tables)
    columns = [REQUEST_KEY]
    for name, model in (("p_old", old), ("p_stopped", stopped), ("p_new", new), ("p_current", current)):
        scored = training.predict(model, scored, keep=[*scoring.REQUEST_FIELDS, *columns])
        scored = scored.withColumnRenamed(training.PROBABILITY, name).drop(training.PREDICTION)
        columns.append(name)
    return scored.select(*columns)


def restock_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Items expected back per product from requests whose outcome is still open."""
    root = work_dir(spark, "restock")
    asked, known = requests(spark, tables), outcome_feed(spark, tables)
    _, run = jobs.train_request_model(spark, asked, known, f"{root}/models", f"{root}/runs", REQUEST_FOREST)
    return spark.read.parquet(jobs.forecast_returned_items(asked, known, run["model_location"], f"{root}/forecast"))


def delivery_time_what_if(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases expected back per category for every delivery time that could be promised."""
    root = work_dir(spark, "delivery-time")
    asked = requests(spark, tables)
    _, run = jobs.train_request_model(spark, asked, outcome_feed(spark, tables), f"{root}/models", f"{root}/runs", REQUEST_FOREST)
    return spark.read.parquet(jobs.forecast_returns_by_delivery_time(asked, run["model_location"], f"{root}/forecast"))


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The faulty fields of the requests that are set aside before scoring, one row each."""
    root = work_dir(spark, "validation")
    _, faulty = jobs.set_faulty_requests_aside(requests(spark, tables), f"{root}/valid", f"{root}/faulty")
    return spark.read.parquet(faulty).select(REQUEST_KEY, F.inline("faults"))


def category_canonical_map(spark: SparkSession, tables: str) -> DataFrame:
    """The agreed name of every category spelling in sales and requests, stored for reports and models."""
    sold = sales(spark, tables).select("sale_id", "category").distinct()
    asked = requests(spark, tables).select(REQUEST_KEY, "category").distinct()
    names = read_table(spark, tables, CATEGORY_NAMES)
    found = categories.category_map(sold.select("category").unionByName(asked.select("category")), names)
    return spark.read.parquet(write_parquet(found, f"{work_dir(spark, 'categories')}/map"))


def request_history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Known outcomes and returns of each request's customer and product when it was made."""
    return history.request_history(requests(spark, tables), outcome_feed(spark, tables))


def delivery_time_predictor() -> "F.Column":
    """Example arithmetic predictor: days/20, plus 0.1 for more than two items."""
    return F.col("delivery_time_days") / F.lit(20.0) + F.when(F.col("quantity") > 2, F.lit(0.1)).otherwise(F.lit(0.0))


def score_with_predictor(spark: SparkSession, tables: str) -> DataFrame:
    """Requests scored by a user-supplied arithmetic predictor, passed through unchecked."""
    return scoring.score_with_predictor(
        requests(spark, tables), delivery_time_predictor(), keys=[REQUEST_KEY], carried=CARRIED
    )


def cross_validated_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Five-fold accuracy of the request forest; folds by hash of request_id."""
    labelled = cut_lineage(request_training_set(spark, tables).withColumn("_fold", sampling.fold_of(REQUEST_KEY, 5)))
    rows = []
    for f in range(5):
        model = jobs.fit_request_model(labelled.where(F.col("_fold") != f), REQUEST_FOREST)
        m = training.holdout_metrics(
            training.predict(model, labelled.where(F.col("_fold") == f), keep=[REQUEST_KEY, LABEL])
        ).first()
        rows.append((f, m["n_test"], m["accuracy"]))
    schema = StructType(
        [StructField("fold", IntegerType()), StructField("n_test", LongType()), StructField("accuracy", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def grid_search_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout accuracy over trees {20, 100} x depth {5, 10}; the best is stored as current."""
    labelled = cut_lineage(request_training_set(spark, tables))
    train, test = sampling.split_sides(labelled, REQUEST_KEY, REQUEST_FOREST.seed)
    results = []
    for trees in (20, 100):
        for depth in (5, 10):
            params = ForestParams(num_trees=trees, max_depth=depth, seed=42)
            model = jobs.fit_request_model(train, params)
            acc = training.holdout_metrics(training.predict(model, test, keep=[REQUEST_KEY, LABEL])).first()["accuracy"]
            results.append((trees, depth, float(acc), model))
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    root = work_dir(spark, "grid-search")
    schema = StructType([train.schema[c] for c in scoring.REQUEST_FIELDS])
    artifacts.save_model(best[3], f"{root}/models", artifacts.new_run_id(), schema)
    out_schema = StructType(
        [
            StructField("num_trees", IntegerType()),
            StructField("max_depth", IntegerType()),
            StructField("accuracy", DoubleType()),
            StructField("chosen", BooleanType()),
        ]
    )
    return spark.createDataFrame([(t, d, a, (t, d) == (best[0], best[1])) for t, d, a, _ in results], out_schema)


def threshold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 per cut-off 0.05..0.95 on held-out requests; best F1 marked."""
    model, _, test = fitted_request_model(spark, tables)
    scored = training.predict(model, test, keep=[REQUEST_KEY, LABEL])
    thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    metrics = training.threshold_metrics(scored, thresholds).collect()
    best = sorted(metrics, key=lambda r: (-r["f1"], r["threshold"]))[0]["threshold"]
    schema = StructType(
        [
            StructField("threshold", DoubleType()),
            StructField("precision", DoubleType()),
            StructField("recall", DoubleType()),
            StructField("f1", DoubleType()),
            StructField("best", BooleanType()),
        ]
    )
    return spark.createDataFrame(
        [(r["threshold"], r["precision"], r["recall"], r["f1"], r["threshold"] == best) for r in metrics], schema
    )


# Population stability index above which a feature counts as drifted.
PSI_ALERT = 0.2
# Floor for a bin's share when computing the index, so empty bins stay finite.
PSI_FLOOR = 1e-4


def request_feature_bins() -> list[tuple[str, "F.Column"]]:
    """Each request feature as a bin label; nulls get their own bin."""
    missing = F.lit("<null>")
    return [
        ("category", F.coalesce(category_key("category"), missing)),
        ("customer_type", F.coalesce(F.col("customer_type"), missing)),
        ("payment_method", F.coalesce(category_key("payment_method"), missing)),
        ("delivery_time_days", F.coalesce(F.col("delivery_time_days").cast("string"), missing)),
        ("quantity", F.coalesce(F.col("quantity").cast("string"), missing)),
        ("price_band", F.coalesce(F.floor(F.log2(F.col("price") + 1)).cast("long").cast("string"), missing)),
    ]


def request_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Population stability index of each request feature, first versus last quarter of request time.

    Distinct requests are binned per feature (categories by trimmed lower
    case, prices by powers of two); the index sums (late - early) x
    ln(late / early) over bins, with shares floored at 1e-4. One aggregation
    pass bins all features; only bin counts are joined.
    """
    reqs = distinct_request_rows(spark, tables).withColumn("_t", epoch_micros("requested_at"))
    # Copies do not move the time range, so its bounds come from the raw rows
    # with a partial aggregate and no shuffle.
    times = requests(spark, tables).select(epoch_micros("requested_at").alias("_t"))
    t0 = times.select(F.min("_t")).scalar()
    t1 = times.select(F.max("_t")).scalar()
    period = (
        F.when((F.col("_t") - t0) * 4 < (t1 - t0), F.lit("early"))
        .when((t1 - F.col("_t")) * 4 <= (t1 - t0), F.lit("late"))
    )
    bins = F.array(*[F.struct(F.lit(n).alias("feature"), b.alias("bin")) for n, b in request_feature_bins()])
    counts = (
        reqs.select(period.alias("period"), F.inline(bins))
        .where(F.col("period").isNotNull())
        .groupBy("feature", "period", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("feature", "period").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["feature", "period"]).withColumn("share", F.col("n") / F.col("total"))
    early = shares.where(F.col("period") == "early").select("feature", "bin", F.col("share").alias("e"))
    late = shares.where(F.col("period") == "late").select("feature", "bin", F.col("share").alias("l"))
    e = F.greatest(F.coalesce(F.col("e"), F.lit(0.0)), F.lit(PSI_FLOOR))
    l = F.greatest(F.coalesce(F.col("l"), F.lit(0.0)), F.lit(PSI_FLOOR))
    return (
        early.join(late, ["feature", "bin"], "full")
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("bins"), F.sum((l - e) * F.log(l / e)).alias("psi"))
        .withColumn("drifted", F.col("psi") > PSI_ALERT)
    )


def distinct_request_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per request id (resent copies are identical)."""
    return outcomes.distinct_requests(requests(spark, tables))


def return_reason_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Returned requests per month of request and outcome source, with each source's share of the month.

    Uses each request's valid outcome; both join sides hold one row per
    request id. The share window only sees the few sources of one month.
    """
    latest = outcomes.latest_outcome(outcome_feed(spark, tables), with_versions=False).where(F.col("returned") == 1)
    months = requests(spark, tables).select(
        REQUEST_KEY, F.trunc(F.to_date("requested_at"), "month").alias("month")
    ).distinct()
    counts = (
        latest.join(months, REQUEST_KEY)
        .groupBy("month", "source")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    w = Window.partitionBy("month")
    return counts.withColumn("share_of_month", F.col("returns") / F.sum("returns").over(w))


def outcome_correction_report(spark: SparkSession, tables: str) -> DataFrame:
    """How outcome corrections behave, per source of the correcting (valid) outcome.

    Only requests with more than one outcome row count. ``flipped`` counts
    requests whose valid outcome says the opposite of the first one recorded
    (earliest ``observed_at``; ties by source, then returned ascending), and
    the delays are hours from the first to the valid observation. A row that is
    delivered twice is no correction.
    """
    feed = outcome_feed(spark, tables).distinct()
    first_rank = F.struct(epoch_micros("observed_at").alias("t"), F.col("source").alias("s"), F.col("returned").alias("r"))
    per_request = (
        feed.groupBy(REQUEST_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct("returned", "observed_at"), first_rank).alias("_first"),
            outcomes.valid_outcome_aggregate().alias("_valid"),
        )
        .where(F.col("versions") > 1)
    )
    delay_h = (epoch_micros("_valid.observed_at") - epoch_micros("_first.observed_at")) / F.lit(3_600_000_000.0)
    return (
        per_request.select(
            F.col("_valid.source").alias("source"),
            (F.col("_valid.returned") != F.col("_first.returned")).alias("_flip"),
            delay_h.alias("_delay"),
        )
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("corrected_requests"),
            F.count_if("_flip").alias("flipped"),
            F.avg("_delay").alias("mean_delay_hours"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def expected_refund_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Expected returned value per category key and month: latest usable score x price x quantity.

    Each request counts once with its most recent usable probability
    (not null, not NaN, within [0, 1]); requests without one are left out.
    """
    scores = read_table(spark, tables, SCORES).where(monitoring.valid_probability())
    latest = monitoring.latest_score_per_request(scores).select(REQUEST_KEY, "return_probability")
    reqs = outcomes.distinct_requests(
        requests(spark, tables).select(REQUEST_KEY, "category", "price", "quantity", "requested_at")
    )
    value = F.col("price") * F.col("quantity")
    return (
        reqs.join(latest, REQUEST_KEY)
        .groupBy(category_key("category").alias("category_key"), F.trunc(F.to_date("requested_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(value).alias("request_value"),
            F.sum(value * F.col("return_probability")).alias("expected_refund"),
        )
    )
