"""Named model reports on sales: fit, predict, evaluate, explain and store.

Rows are the labelled, encoded cleaned sales with ``sale_id`` as key; the
test side is ``split_hash(sale_id) mod 100 < 20``. The forest is fitted on
the executors and only model-sized objects reach the driver.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from returnrisk.operators import artifacts, explain, sampling, training
from returnrisk.operators.features import (
    INDEX_SUFFIX,
    LABEL,
    PURCHASE_TIME_FEATURES,
    SALES_FEATURES,
    FeatureSpec,
    encode_feature_table,
    fit_category_dictionary,
    indexer_from_dictionary,
)
from returnrisk.operators.training import ForestParams
from returnrisk.plans import jobs
from returnrisk.plans.sales_reports import cleaned_sales, feature_rows
from returnrisk.session import work_dir
from returnrisk.sources.parquet import write_parquet

KEY = "sale_id"
# Forest used by the sales model reports: 100 trees, seed 42, depth 10.
SALES_FOREST = ForestParams(num_trees=100, max_depth=10, seed=42)
# Forest on purchase-time features: their signal is weak, so shallower trees
# (depth 6) avoid fitting noise and keep accuracy at the majority-class level.
PURCHASE_TIME_FOREST = ForestParams(num_trees=100, max_depth=6, seed=42)


def _indexed(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    for c in spec.categorical:
        rows = rows.withColumnRenamed(c, c + INDEX_SUFFIX)
    return rows


def split_feature_rows(spark: SparkSession, tables: str, spec: FeatureSpec = SALES_FEATURES):
    """Labelled, encoded sales split into training and test sides by hash of sale_id."""
    rows = _indexed(feature_rows(spark, tables, spec), spec)
    return sampling.split_sides(rows, KEY, SALES_FOREST.seed)


def fitted_sales_forest(spark: SparkSession, tables: str, spec: FeatureSpec = SALES_FEATURES, params: ForestParams = SALES_FOREST):
    """A sales forest fitted on the training side, with both sides."""
    train, test = split_feature_rows(spark, tables, spec)
    model = training.fit_forest(train, spec, params)
    return model, train, test


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the forest on the training side; describe it with its training accuracy."""
    model, train, _ = fitted_sales_forest(spark, tables)
    scored = training.predict(model, train, keep=[KEY, LABEL])
    metrics = training.holdout_metrics(scored)
    forest = training.forest_of(model)
    return metrics.select(
        F.col("n_test").alias("n_train"),
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(forest.numFeatures).cast("int").alias("num_features"),
        F.col("accuracy").alias("train_accuracy"),
    )


def predict_class(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted class of every test row."""
    model, _, test = fitted_sales_forest(spark, tables)
    return training.predict(model, test, keep=[KEY, LABEL]).select(KEY, LABEL, training.PREDICTION)


def holdout_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy on the test side and the majority-class share."""
    model, _, test = fitted_sales_forest(spark, tables)
    return training.holdout_metrics(training.predict(model, test, keep=[KEY, LABEL])).select(
        "n_test", "n_correct", "accuracy", "majority_share"
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows per (true, predicted) class."""
    model, _, test = fitted_sales_forest(spark, tables)
    return training.confusion_matrix(training.predict(model, test, keep=[KEY, LABEL]))


def _auc_row(spark: SparkSession, scored: DataFrame) -> tuple[int, int, float]:
    scored = scored.persist()
    try:
        counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("p")).first()
        auc = training.area_under_roc(scored)
    finally:
        scored.unpersist()
    return counts["n"], counts["p"], auc


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Area under the ROC curve of class-1 probabilities on the test side."""
    model, _, test = fitted_sales_forest(spark, tables)
    n, p, auc = _auc_row(spark, training.predict(model, test, keep=[KEY, LABEL]))
    schema = StructType(
        [StructField("n_test", LongType()), StructField("n_positive", LongType()), StructField("auc", DoubleType())]
    )
    return spark.createDataFrame([(n, p, auc)], schema)


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Impurity-decrease share of each feature, ranked."""
    model, _, _ = fitted_sales_forest(spark, tables)
    pairs = training.feature_importances(model, SALES_FEATURES)
    ranked = sorted(pairs, key=lambda kv: (-kv[1], kv[0]))
    schema = StructType(
        [StructField("feature", StringType()), StructField("importance", DoubleType()), StructField("rank", IntegerType())]
    )
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)], schema)


def save_and_reload_model(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities of the fitted model and of the stored-and-loaded current model."""
    model, train, test = fitted_sales_forest(spark, tables)
    root = work_dir(spark, "models")
    cols = list(SALES_FEATURES.numeric) + [c + INDEX_SUFFIX for c in SALES_FEATURES.categorical]
    example = sampling.first_rows_by_hash(train, KEY, cols, 5).drop("position")
    location = artifacts.save_model(model, root, artifacts.new_run_id(), StructType([train.schema[c] for c in cols]), example)
    loaded = artifacts.load_model(location)
    before = training.predict(model, test, keep=[KEY] + cols).select(KEY, *cols, F.col(training.PROBABILITY).alias("p_before"))
    after = training.predict(loaded, before, keep=[KEY, "p_before"]).select(
        KEY, "p_before", F.col(training.PROBABILITY).alias("p_after")
    )
    return after


def encoded_sales(spark: SparkSession, tables: str):
    """Labelled, encoded sales and the indexer that encodes later ones; unseen values map to the dictionary size."""
    cleaned = cleaned_sales(spark, tables)
    dictionary = fit_category_dictionary(cleaned, SALES_FEATURES.categorical)
    rows = encode_feature_table(cleaned, SALES_FEATURES, [KEY], dictionary)
    return rows, indexer_from_dictionary(dictionary, SALES_FEATURES.categorical, "keep")


def train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, evaluate, log and store the sales model; one row describing the run."""
    rows, indexer = encoded_sales(spark, tables)
    root = work_dir(spark, "training")
    result = jobs.train_and_evaluate(
        spark, rows, KEY, f"{root}/models", f"{root}/runs", SALES_FEATURES, SALES_FOREST, indexer
    )
    return run_summary(spark, result)


def run_summary(spark: SparkSession, result: jobs.TrainingResult) -> DataFrame:
    """One-row description of a training run."""
    schema = StructType(
        [
            StructField("experiment", StringType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("n_test_positive", LongType()),
            StructField("n_estimators", IntegerType()),
            StructField("max_depth", IntegerType()),
            StructField("accuracy", DoubleType()),
        ]
    )
    row = (
        result.experiment,
        result.n_train,
        result.n_test,
        result.n_test_positive,
        result.n_estimators,
        result.max_depth,
        result.accuracy,
    )
    return spark.createDataFrame([row], schema)


def train_purchase_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Honest model on purchase-time features: accuracy, majority share and AUC on the test side."""
    spec = PURCHASE_TIME_FEATURES
    model, train, test = fitted_sales_forest(spark, tables, spec, PURCHASE_TIME_FOREST)
    scored = training.predict(model, test, keep=[KEY, LABEL]).persist()
    try:
        m = training.holdout_metrics(scored).first()
        auc = training.area_under_roc(scored)
    finally:
        scored.unpersist()
    n_train = train.count()
    schema = StructType(
        [
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("accuracy", DoubleType()),
            StructField("majority_share", DoubleType()),
            StructField("auc", DoubleType()),
        ]
    )
    return spark.createDataFrame([(n_train, m["n_test"], m["accuracy"], m["majority_share"], auc)], schema)


def log_training_run(spark: SparkSession, tables: str) -> DataFrame:
    """Train twice (20 trees of depth 5, then 100 of depth 10) into one run log; read it back."""
    rows, indexer = encoded_sales(spark, tables)
    root = work_dir(spark, "run-log")
    # Both runs read the features several times, so they are stored once.
    write_parquet(rows, f"{root}/features")
    rows = spark.read.parquet(f"{root}/features")
    for trees, depth in ((20, 5), (100, 10)):
        params = ForestParams(num_trees=trees, max_depth=depth, seed=42)
        jobs.train_and_evaluate(spark, rows, KEY, f"{root}/models", f"{root}/runs", SALES_FEATURES, params, indexer)
    return artifacts.read_run_log(spark, f"{root}/runs").select(
        "run_id", "experiment", "n_estimators", "max_depth", "accuracy", "started_at"
    )


def per_row_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Each cleaned sale's return probability split into a baseline and one effect per feature."""
    # Effects are read off thresholds in the features' own units.
    model, train, _ = fitted_sales_forest(spark, tables, params=replace(SALES_FOREST, bin_above=None))
    nodes = explain.forest_nodes(spark, training.forest_of(model), work_dir(spark, "forest-nodes"))
    rows = feature_rows(spark, tables)
    return explain.explain_rows(rows, nodes, SALES_FEATURES.vector_names, keys=[KEY, LABEL])
