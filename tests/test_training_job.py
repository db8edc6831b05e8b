"""The whole training job on a small invented CSV export, then resumed after a stop."""

import os
import random

import pytest

from returnrisk.operators.training import ForestParams
from returnrisk.plans import jobs

HEADER = (" Item Name,Category ,Version,Item Code,Item ID (SKU),Buyer ID,Transaction ID,Date,Final Quantity,"
          "Total Revenue,Price Reductions,Refunds,Final Revenue,Sales Tax,Overall Revenue,Refunded Item Count,"
          "Purchased Item Count")


def _export(folder, files=3, lines=300, seed=7):
    """Invented sales lines in which refunds reveal the return, as in real exports."""
    rnd = random.Random(seed)
    for f in range(files):
        out = [HEADER]
        for i in range(lines):
            qty = rnd.randint(1, 4)
            ret = rnd.randint(0, qty) if rnd.random() < 0.3 else 0
            total = round(qty * rnd.uniform(5, 50), 2)
            refunds = -round(total * ret / qty, 2)
            final = round(total + refunds, 2)
            tax = round(final * 0.2, 2)
            cat = rnd.choice(["Toys", "Books", "Garden", "toys"])
            out.append(f"Item {i},{cat},v1.{rnd.randint(0, 3)},IC-{i},{1000 + i},{rnd.randint(1, 50)},TX-{f}-{i},"
                       f"2024-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)},{qty - ret},{total:.2f},0.00,{refunds:.2f},"
                       f"{final:.2f},{tax:.2f},{final + tax:.2f},{ret},{qty}")
        path = os.path.join(folder, f"exports/p{f}/sales_{f}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(out) + "\n")


def test_training_job_runs_resumes_and_forces(spark, scratch):
    source = f"{scratch}/source"
    _export(source)
    loc = jobs.TrainingLocations.under(f"{scratch}/job")
    params = ForestParams(num_trees=10, max_depth=5)
    first = jobs.run_training_job(spark, source, loc, params)
    assert first["n_clean"] == 900 and first["n_train"] + first["n_test"] == 900
    assert first["accuracy"] >= 0.97
    table = spark.read.parquet(loc.features).drop(jobs.SOURCE_KEY)
    expected = sorted(tuple(r) for r in table.collect())

    # Stop midway: the feature table half written, without its marker.
    cleaned_files = {n: open(os.path.join(loc.cleaned, n), "rb").read() for n in os.listdir(loc.cleaned)}
    spark.read.parquet(loc.cleaned).limit(5).write.mode("overwrite").parquet(loc.features)
    os.remove(os.path.join(loc.features, "_SUCCESS"))
    jobs.run_training_job(spark, source, loc, params)
    again = sorted(tuple(r) for r in spark.read.parquet(loc.features).drop(jobs.SOURCE_KEY).collect())
    assert again == expected
    assert {n: open(os.path.join(loc.cleaned, n), "rb").read() for n in os.listdir(loc.cleaned)} == cleaned_files

    forced = jobs.run_training_job(spark, source, loc, params, force=True)
    assert forced["n_clean"] == 900
    runs = spark.read.parquet(loc.run_log)
    assert runs.select("run_id").distinct().count() == runs.count() >= 2


def test_training_job_rebuilds_what_its_input_made_stale(spark, scratch):
    source = f"{scratch}/source"
    _export(source)
    loc = jobs.TrainingLocations.under(f"{scratch}/job")
    params = ForestParams(num_trees=5, max_depth=4)
    first = jobs.run_training_job(spark, source, loc, params)
    assert jobs.run_training_job(spark, source, loc, params) == first
    other = jobs.run_training_job(spark, source, loc, ForestParams(num_trees=6, max_depth=4))
    assert spark.read.parquet(loc.run_log).count() == 2 and other["n_clean"] == 900

    # A smaller source, and a stop while it is being cleaned.
    os.remove(f"{source}/exports/p2/sales_2.csv")
    jobs.land_and_clean(spark, source, loc, force=True)
    os.remove(os.path.join(loc.cleaned, "_SUCCESS"))
    after = jobs.run_training_job(spark, source, loc, params)
    assert after["n_clean"] == 600 == after["n_train"] + after["n_test"]


def test_training_job_stopped_between_dictionary_and_features(spark, scratch, monkeypatch):
    source = f"{scratch}/source"
    _export(source)
    loc = jobs.TrainingLocations.under(f"{scratch}/job")
    params = ForestParams(num_trees=5, max_depth=4)
    jobs.run_training_job(spark, source, loc, params)
    _export(source, lines=100, seed=8)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "encode_feature_table", stop)
        with pytest.raises(RuntimeError):
            jobs.run_training_job(spark, source, loc, params, force=True)
    after = jobs.run_training_job(spark, source, loc, params)
    assert after["n_clean"] == 300 == spark.read.parquet(loc.features).count()
