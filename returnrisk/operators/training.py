"""Distributed random-forest training, prediction and evaluation (Spark MLlib).

A model is a ``PipelineModel``: a category indexer, a projection that turns
missing numbers into a sentinel, a vector assembler and the forest. Training
runs on the executors; nothing data-sized is collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import DEFAULT_SEED
from returnrisk.operators.features import INDEX_SUFFIX, LABEL, FeatureSpec
from returnrisk.session import cut_lineage

NUM_SUFFIX = "_num"
BIN_SUFFIX = "_bin"
PROBABILITY = "return_probability"
PREDICTION = "prediction"
# Stand-in for a missing or NaN number, far below any real amount or count.
MISSING_NUMBER = -1.0e9


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings. The defaults follow a single-machine forest:
    100 trees, Gini impurity, bootstrap, one-instance leaves, and
    ``floor(sqrt(p))`` features tried per split."""

    num_trees: int = 100
    max_depth: int = 10
    seed: int = DEFAULT_SEED
    max_bins: int = 32
    min_instances_per_node: int = 1
    impurity: str = "gini"
    bootstrap: bool = True
    feature_subset: str | None = None
    # Memory per executor for split statistics; more lets one pass over the
    # rows split more nodes at once.
    max_memory_mb: int = 1024
    # Training rows per partition, within the least and most partitions.
    rows_per_partition: int = 100_000
    partitions: tuple[int, int] = (8, 10_000)
    # With more training rows than this, features are cut into bins first and
    # rows with equal bins are merged. None keeps the forest's thresholds in
    # the features' own units at any size.
    bin_above: int | None = 1_000_000
    binned_rows_per_partition: int = 25_000

    def subset_for(self, num_features: int) -> str:
        if self.feature_subset:
            return self.feature_subset
        return str(max(1, math.floor(math.sqrt(num_features))))


class OneClassError(ValueError):
    """Training rows hold only one class, so no classifier can be learned."""


def prepare_statement(spec: FeatureSpec) -> str:
    """SQL of the projection that feeds the assembler: numbers as doubles, missing as a sentinel."""
    parts = [
        f"nanvl(coalesce(CAST(`{c}` AS DOUBLE), {MISSING_NUMBER!r}D), {MISSING_NUMBER!r}D) AS `{c}{NUM_SUFFIX}`"
        for c in spec.numeric
    ]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def assembler_inputs(spec: FeatureSpec) -> list[str]:
    return [c + NUM_SUFFIX for c in spec.numeric] + [c + INDEX_SUFFIX for c in spec.categorical]


def _bin_bounds(cells: list[tuple[float, int]], max_bins: int) -> list[float]:
    """Lower bounds of at most ``max_bins`` bins of about equal counts; ``cells`` are ordered (lowest value, count)."""
    # The smallest bins that are few enough.
    size = sum(n for _, n in cells) / max_bins / 8
    while True:
        bounds, held = [cells[0][0]], 0
        for low, n in cells:
            if held and held + n > size:
                bounds.append(low)
                held = 0
            held += n
        if len(bounds) <= max_bins:
            return bounds
        size *= 1.05


def fit_bins(df: DataFrame, columns: list[str], max_bins: int) -> Bucketizer:
    """Cut each column into at most ``max_bins`` bins, a frequent value into one of its own.

    All rows are counted by the first three digits of their values, so the
    bounds do not depend on how the rows are partitioned, and a few thousand
    counts per column reach the driver.
    """
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    power = F.when(F.col("v") == 0, 0).otherwise(F.floor(F.log10(F.abs("v"))))
    digits = F.floor(F.col("v") / F.pow(F.lit(10.0), power - 2))
    cells = (
        df.select(F.inline(values))
        .groupBy("i", power.alias("power"), digits.alias("digits"))
        .agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("n"))
    )
    found: list[list[tuple[float, int]]] = [[] for _ in columns]
    for r in cells.collect():
        found[r["i"]].append((r["low"], r["n"]))
    bounds = [[b for b in _bin_bounds(sorted(f), max_bins)[1:] if math.isfinite(b)] for f in found]
    # A column with one bin needs a bound all the same.
    splits = [[-math.inf, *(b or [0.0]), math.inf] for b in bounds]
    return Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[c + BIN_SUFFIX for c in columns])


def fit_forest(
    encoded: DataFrame,
    spec: FeatureSpec,
    params: ForestParams = ForestParams(),
    indexer: StringIndexerModel | None = None,
    label: str = LABEL,
) -> PipelineModel:
    """Fit a forest on rows whose categorical features are already indexed.

    ``encoded`` holds the numeric features, ``<name>_idx`` for each
    categorical feature and the label. One class only is an error. The rows
    are persisted for the duration of the fit (the forest makes one pass per
    tree level) and released afterwards. When ``indexer`` is given it becomes
    the first stage, so the returned model accepts raw category strings.

    A forest tells values apart only by ``max_bins`` bins per feature. Beyond
    ``params.bin_above`` rows the bins are made first, as a stage of the model,
    and rows with equal bins and label train as one weighted row. The passes
    then grow with the number of different rows, not with the table.
    """
    prepare = SQLTransformer(statement=prepare_statement(spec))
    inputs = assembler_inputs(spec)
    features = [*spec.numeric, *[c + INDEX_SUFFIX for c in spec.categorical]]
    columns = encoded.select(*features, F.col(label).cast("double").alias("_label"))
    # Class counts come from the scan with a partial aggregate (no big shuffle).
    counts = {r["_label"]: r["n"] for r in columns.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len([n for n in counts.values() if n > 0]) < 2:
        raise OneClassError(f"training rows hold one class only: {counts}")
    n_rows, rows_per_partition, prepared = sum(counts.values()), params.rows_per_partition, [prepare]
    binned = params.bin_above is not None and n_rows > params.bin_above
    if binned:
        columns = prepare.transform(columns)
        bins = fit_bins(columns, inputs, params.max_bins)
        inputs = bins.getOutputCols()
        columns = bins.transform(columns).select(*[F.col(c).alias(c, metadata={}) for c in inputs], "_label")
        prepared.append(bins)
    assemble = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    # Identical rows (copies, or equal features and label) become one row
    # weighted by their count. Partial aggregation combines them before the
    # shuffle, so even a group holding a third of all rows costs one row per
    # map task, and the rows left are distinct.
    weighted = columns.groupBy(*columns.columns).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    if binned:
        weighted = cut_lineage(weighted)
        n_rows, rows_per_partition = weighted.count(), params.binned_rows_per_partition
    # Every tree level is one pass over the rows. The forest draws bootstrap
    # samples per partition in row order, so the distinct rows are placed by a
    # hash of their values into a count that depends only on the number of rows,
    # and sorted: the same rows give the same forest however the input was
    # partitioned and however many cores there are.
    least, most = params.partitions
    partitions = min(most, max(least, math.ceil(n_rows / rows_per_partition)))
    placed = weighted.repartition(partitions, *columns.columns).sortWithinPartitions(*columns.columns)
    # Binary label metadata spares the forest a pass to find the number of classes.
    label_meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "_label"}}
    data = assemble.transform(placed if binned else prepare.transform(placed)).select(
        "features", F.col("_label").alias("_label", metadata=label_meta), "_w"
    )
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = RandomForestClassifier(
            featuresCol="features",
            labelCol="_label",
            weightCol="_w",
            numTrees=params.num_trees,
            maxDepth=params.max_depth,
            maxBins=params.max_bins,
            minInstancesPerNode=params.min_instances_per_node,
            impurity=params.impurity,
            bootstrap=params.bootstrap,
            featureSubsetStrategy=params.subset_for(len(spec.numeric) + len(spec.categorical)),
            seed=params.seed,
            maxMemoryInMB=params.max_memory_mb,
            # Keep each row's current node in a cached column instead of
            # shipping all trees to the executors on every pass; it is
            # checkpointed to the session's checkpoint folder every 10 passes.
            cacheNodeIds=True,
            checkpointInterval=10,
        ).fit(data)
    finally:
        data.unpersist()
    fitted_stages = [*prepared, assemble, forest]
    stages = ([indexer] if indexer is not None else []) + fitted_stages
    return PipelineModel(stages=stages)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


def class_one_probability(probability: str = "probability"):
    """Probability of class 1 from the model's vector; 0 when the model knows one class."""
    return F.coalesce(F.try_element_at(vector_to_array(F.col(probability)), F.lit(2)), F.lit(0.0))


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply ``model`` and return ``keep`` columns plus the class and class-1 probability."""
    keep = keep if keep is not None else df.columns
    out = model.transform(df)
    return out.select(
        *keep,
        F.col("prediction").cast("int").alias(PREDICTION),
        class_one_probability().alias(PROBABILITY),
    )


def holdout_metrics(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """``n_test``, ``n_correct``, ``accuracy``, ``majority_share`` and ``n_positive`` in one aggregate."""
    n = F.count(F.lit(1))
    correct = F.count_if(F.col(label) == F.col(PREDICTION))
    pos = F.count_if(F.col(label) == 1)
    return scored.agg(
        n.alias("n_test"),
        correct.alias("n_correct"),
        pos.alias("n_positive"),
    ).select(
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct"), F.col("n_test")).cast("double").alias("accuracy"),
        F.try_divide(F.greatest("n_positive", F.col("n_test") - F.col("n_positive")), F.col("n_test")).cast("double").alias("majority_share"),
        "n_positive",
    )


def confusion_matrix(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per (y, prediction) in {0,1}², all four cells present, from one aggregate."""
    cells = [(y, p) for y in (0, 1) for p in (0, 1)]
    wide = scored.agg(
        *[F.count_if((F.col(label) == y) & (F.col(PREDICTION) == p)).alias(f"c{y}{p}") for y, p in cells]
    )
    args = [F.lit(4)]
    for y, p in cells:
        args += [F.lit(y), F.lit(p), F.col(f"c{y}{p}")]
    return wide.select(F.stack(*args)).toDF(label, PREDICTION, "rows").select(
        F.col(label).cast("int"), F.col(PREDICTION).cast("int"), F.col("rows").cast("long")
    )


def area_under_roc(scored: DataFrame, label: str = LABEL, score: str = PROBABILITY) -> float:
    """Exact area under the ROC curve, ties counting one half.

    MLlib groups rows by distinct score, sorts the groups with a range
    partitioner and sums per partition; ``numBins=0`` keeps every distinct
    score, so the value is exact and no data-sized collect happens.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    return float(evaluator.evaluate(data))


def feature_importances(model: PipelineModel, spec: FeatureSpec) -> list[tuple[str, float]]:
    """Mean impurity decrease share of each feature, in vector order (sums to 1)."""
    values = forest_of(model).featureImportances.toArray()
    return list(zip(spec.vector_names, [float(v) for v in values]))


def threshold_metrics(scored: DataFrame, thresholds: list[float], label: str = LABEL) -> DataFrame:
    """Precision, recall and F1 of flagging ``probability >= t`` for each threshold.

    All thresholds are counted in one aggregation pass; undefined ratios are 0.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = F.col(PROBABILITY) >= F.lit(t)
        aggs += [
            F.count_if(flagged & (F.col(label) == 1)).alias(f"tp{i}"),
            F.count_if(flagged & (F.col(label) != 1)).alias(f"fp{i}"),
            F.count_if(~flagged & (F.col(label) == 1)).alias(f"fn{i}"),
        ]
    args = [F.lit(len(thresholds))]
    for i, t in enumerate(thresholds):
        args += [F.lit(float(t)), F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")]
    counts = scored.agg(*aggs).select(F.stack(*args)).toDF("threshold", "tp", "fp", "fn")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")), F.lit(0.0))
    return (
        counts.withColumn("p", precision.cast("double"))
        .withColumn("r", recall.cast("double"))
        .select(
            F.col("threshold").cast("double"),
            F.col("p").alias("precision"),
            F.col("r").alias("recall"),
            f1.cast("double").alias("f1"),
        )
    )
