"""Per-row explanations of a forest's class-1 probability (path attribution).

For one tree, the probability at the leaf a row reaches equals the root's
probability plus, for every split on the way down, the change from the
parent node to the child. Crediting each change to the split's feature and
averaging over trees gives ``baseline + sum(effects) = probability``.

The forest's nodes are read from the saved model, a group of trees at a time,
and shipped to the executors as number arrays; rows are explained in Arrow
batches with vectorised tree traversal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from returnrisk.operators.training import MISSING_NUMBER

# Nodes read and shipped together; a larger tree makes a group of its own.
GROUP_NODES = 2_000_000


def forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel, scratch_uri: str
) -> list[dict[str, np.ndarray]]:
    """Node arrays of every tree, by groups of trees: child links, split feature and threshold, class-1 share."""
    forest.write().overwrite().save(scratch_uri)
    stats = F.col("nodeData.impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    nodes = spark.read.parquet(f"{scratch_uri}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.coalesce("nodeData.split.featureIndex", F.lit(-1)).alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        F.when(total > 0, F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)) / total).otherwise(0.0).alias("p1"),
        F.col("nodeData.split.numCategories").alias("categories"),
    )
    if not nodes.where("categories > 0").isEmpty():
        raise ValueError("categorical splits are not supported; index categories as ordered numbers")

    groups: list[list[int]] = []
    size = 0
    for tree, count in sorted(map(tuple, nodes.groupBy("tree").count().collect())):
        if not groups or size + count > GROUP_NODES:
            groups.append([])
            size = 0
        groups[-1].append(tree)
        size += count
    return [_group_arrays(nodes.where(F.col("tree").between(trees[0], trees[-1]))) for trees in groups]


def _group_arrays(nodes: DataFrame) -> dict[str, np.ndarray]:
    rows = nodes.drop("categories").toPandas().sort_values(["tree", "id"])
    column = {c: rows[c].to_numpy() for c in rows}
    # The nodes of a tree are numbered from 0, so a link is a distance from its root.
    roots = np.flatnonzero(column["id"] == 0)
    root = np.repeat(roots, np.diff([*roots, len(rows)]))
    link = lambda child: np.where(child >= 0, root + child, -1)
    return {
        "left": link(column["left"]),
        "right": link(column["right"]),
        "feature": column["feature"].astype(int),
        "threshold": column["threshold"].astype("float64"),
        "p1": column["p1"],
        "roots": roots,
    }


def explain_rows(
    df: DataFrame,
    nodes: Sequence[dict[str, np.ndarray]],
    feature_names: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """``keys``, ``return_probability``, ``baseline`` and one ``<feature>_effect`` per feature.

    ``df`` holds the feature columns (numbers, categories as indexes) in
    vector order; missing numbers go the way that they go in the model. Effects
    add up with the baseline to the probability.
    """
    spark = df.sparkSession
    shipped = [spark.sparkContext.broadcast(group) for group in nodes]
    names = list(feature_names)
    missing = MISSING_NUMBER
    trees = max(1, sum(len(group["roots"]) for group in nodes))
    base = sum(float(group["p1"][group["roots"]].sum()) for group in nodes) / trees
    key_fields = [df.schema[k] for k in keys]
    out_schema = StructType(
        key_fields
        + [StructField("return_probability", DoubleType()), StructField("baseline", DoubleType())]
        + [StructField(f"{n}_effect", DoubleType()) for n in names]
    )

    def explain(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64")
            x = np.where(np.isnan(x), missing, x)
            n = len(pdf)
            effects = np.zeros((n, len(names)))
            prob = np.zeros(n)
            idx = np.arange(n)
            for group in shipped:
                nd = group.value
                left, right, feat, thr, p1 = nd["left"], nd["right"], nd["feature"], nd["threshold"], nd["p1"]
                for r in nd["roots"]:
                    node = np.full(n, r)
                    active = left[node] >= 0
                    while active.any():
                        f = feat[node]
                        go_left = np.where(active, x[idx, np.maximum(f, 0)] <= thr[node], False)
                        child = np.where(active, np.where(go_left, left[node], right[node]), node)
                        delta = np.where(active, p1[child] - p1[node], 0.0)
                        effects[idx[active], f[active]] += delta[active]
                        node = child
                        active = left[node] >= 0
                    prob += p1[node]
            out = pdf[list(keys)].copy()
            out["return_probability"] = prob / trees
            out["baseline"] = base
            for j, name in enumerate(names):
                out[f"{name}_effect"] = effects[:, j] / trees
            yield out

    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(explain, out_schema)
