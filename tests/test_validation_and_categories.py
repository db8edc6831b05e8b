"""Validating requests, agreeing on category names, replacing the model and forecasting returned items."""

import pytest
from pyspark.sql import functions as F

from returnrisk.operators.categories import category_map
from returnrisk.operators.scoring import REQUEST_FIELDS
from returnrisk.plans import jobs, request_model

FIELDS = "product_id string, category string, price double, customer_id string, customer_type string, " \
         "delivery_time_days int, payment_method string, quantity int"


def test_every_request_is_passed_on_or_set_aside(spark, scratch):
    # Made-up requests: one valid, the others with faults.
    good = ("P1", "Toys", 9.5, "C1", "New", 0, "card", 1)
    change = lambda **new: tuple(new.get(f, v) for f, v in zip(REQUEST_FIELDS, good, strict=True))
    faults = [
        (good, {}),
        (change(product_id=" \t", category=None), {"product_id": "missing", "category": "missing"}),
        (change(price=float("nan")), {"price": "missing"}),
        (change(price=float("inf"), quantity=0), {"price": "out_of_range", "quantity": "out_of_range"}),
        (change(price=0.0, delivery_time_days=-1), {"price": "out_of_range", "delivery_time_days": "out_of_range"}),
        (change(quantity=None, payment_method=" "), {"quantity": "missing", "payment_method": "missing"}),
    ]
    rows = [(i, *r) for i, (r, _) in enumerate(faults)]
    table = spark.createDataFrame(rows + rows[:3], f"request_id long, {FIELDS}")
    valid, faulty = map(spark.read.parquet, jobs.set_faulty_requests_aside(table, f"{scratch}/valid", f"{scratch}/faulty"))
    assert [tuple(r) for r in valid.collect()] == [rows[0]]
    found = {r["request_id"]: {f["field"]: f["fault"] for f in r["faults"]} for r in faulty.collect()}
    assert found == {i: f for i, (_, f) in enumerate(faults) if f}


def test_spellings_agree_on_one_name(spark):
    uses = ["toys", " Toys", "TOYS ", "TOYS ", "Jeux  vidéo", "jeux vidéo", "Jeux video", "b x", "B  x", "B x", "  ", "", None, "Spielzeug"]
    names = [("Toys ", "Toys"), ("toys", "Spiel"), ("spielzeug", "Toys")]
    found = category_map(
        spark.createDataFrame([(u,) for u in uses], "category string"), spark.createDataFrame(names, "name string, category string")
    )
    assert {r["spelling"]: (r["canonical"], r["uses"]) for r in found.collect()} == {
        "toys": ("Spiel", 1), " Toys": ("Spiel", 1), "TOYS ": ("Spiel", 2), "Spielzeug": ("Toys", 1),
        "Jeux  vidéo": ("Jeux vidéo", 1), "jeux vidéo": ("Jeux vidéo", 1), "Jeux video": ("Jeux video", 1),
        "b x": ("B x", 1), "B  x": ("B x", 1), "B x": ("B x", 1),
    }


def test_the_new_model_takes_over_in_one_step(spark, tables):
    found = request_model.replace_current_model(spark, tables)
    assert found.columns == ["request_id", "p_old", "p_stopped", "p_new", "p_current"]
    _, test = request_model.split_requests(spark, tables)
    rows = found.collect()
    assert sorted(r["request_id"] for r in rows) == sorted(r["request_id"] for r in test.collect())
    assert all(r["p_stopped"] == r["p_old"] and r["p_current"] == r["p_new"] for r in rows)
    assert all(0 <= p <= 1 for r in rows for p in tuple(r)[1:])
    assert any(r["p_old"] != r["p_new"] for r in rows)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_forecast_covers_the_open_requests(spark, request, folder):
    folder = request.getfixturevalue(folder)
    asked = request_model.requests(spark, folder).distinct()
    known = request_model.outcome_feed(spark, folder)
    items = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    waiting = asked.join(known, "request_id", "left_anti").groupBy("product_id").agg(F.count("*"), F.sum(items))
    rows = request_model.restock_forecast(spark, folder).collect()
    assert {r["product_id"]: (r["open_requests"], r["open_items"]) for r in rows} == {r[0]: (r[1], r[2]) for r in waiting.collect()}
    assert all(0 <= r["expected_items"] <= r["open_items"] for r in rows)
    if sum(r["open_requests"] for r in rows) >= 300:
        returned = known.groupBy("request_id").agg(F.max_by("returned", "observed_at").alias("returned")).join(asked, "request_id")
        share = returned.agg(F.sum(items * F.col("returned")) / F.sum(items)).first()[0]
        assert abs(sum(r["expected_items"] for r in rows) / sum(r["open_items"] for r in rows) - share) < 0.1
