import pytest
from pyspark.sql import functions as F

from returnrisk.operators import explain, training
from tests.test_training import SMALL, SPEC, _encode, _planted


@pytest.mark.parametrize("group_nodes", [explain.GROUP_NODES, 20])
def test_effects_add_up_to_the_forest_probability(spark, scratch, monkeypatch, group_nodes):
    monkeypatch.setattr(explain, "GROUP_NODES", group_nodes)
    # A fifth of one feature is missing, as null and as NaN.
    missing = F.when(F.col("k") % 10 == 0, F.lit(None)).when(F.col("k") % 10 == 1, float("nan")).otherwise(F.col("x"))
    df, _ = _encode(_planted(spark, n=1500).withColumn("x", missing.cast("double")))
    model = training.fit_forest(df, SPEC, SMALL)
    nodes = explain.forest_nodes(spark, training.forest_of(model), f"{scratch}/forest")
    assert (len(nodes) > 1) == (group_nodes == 20)
    rows = df.select("k", "x", "days", F.col("cat_idx").alias("cat"))
    ex = explain.explain_rows(rows, nodes, SPEC.vector_names, keys=["k"])
    p = training.predict(model, df, keep=["k"]).select("k", F.col("return_probability").alias("p"))
    effects = [c for c in ex.columns if c.endswith("_effect")]
    j = ex.join(p, "k").withColumn("s", F.col("baseline") + sum(F.col(c) for c in effects))
    worst = j.agg(F.max(F.abs(F.col("s") - F.col("p"))), F.max(F.abs(F.col("return_probability") - F.col("p")))).first()
    assert j.count() == 1500
    assert worst[0] < 1e-9 and worst[1] < 1e-9
