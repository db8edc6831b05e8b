"""Corrected probabilities against the min-max formula of isotonic regression."""

import random
from fractions import Fraction
from itertools import groupby

from returnrisk.operators.calibration import correct_scores, fit_correction
from returnrisk.plans import request_model, score_reports

SCORES = "model_version string, request_id long, return_probability double"


def _outcomes(spark, returned):
    rows = ", ".join(f"({i}L, {y}, 1, timestamp_ntz'2025-01-01', 'carrier')" for i, y in enumerate(returned))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(request_id, returned, refunded_item_count, observed_at, source)")


def _expected(points):
    """Runs of equal corrected values; each value is the largest of the smallest means around its point."""
    merged = [(p, [y for _, y in same]) for p, same in groupby(sorted(points), key=lambda r: r[0])]
    mean = lambda j, k: Fraction(sum(sum(ys) for _, ys in merged[j : k + 1]), sum(len(ys) for _, ys in merged[j : k + 1]))
    last = len(merged)
    values = [max(min(mean(j, k) for k in range(i, last)) for j in range(i + 1)) for i in range(last)]
    runs = []
    for value, found in groupby(zip(values, merged, strict=True), key=lambda r: r[0]):
        inside = [m for _, m in found]
        runs.append((inside[0][0], inside[-1][0], sum(len(ys) for _, ys in inside), float(value)))
    return runs


def test_correction_is_the_best_rising_function(spark):
    chance = random.Random(5)
    returned = [int(chance.random() < i / 120) for i in range(120)]
    points = {v: [(round(chance.random() * 0.3 + i / 200, 2), i) for i in range(120)] for v in ("a", "b")}
    # Scores that do not count: unusable probabilities and a request without outcome.
    odd = [("a", 3, None), ("a", 3, float("nan")), ("b", 3, 1.5), ("b", 3, -0.1), ("b", 999, 0.5), ("c", 999, 0.5)]
    rows = [(v, i, p) for v, found in points.items() for p, i in found] + odd
    found = fit_correction(spark.createDataFrame(rows, SCORES).repartition(5), _outcomes(spark, returned)).collect()
    for version, scored in points.items():
        got = sorted(tuple(r)[1:] for r in found if r["model_version"] == version)
        assert got == _expected([(p, returned[i]) for p, i in scored])
    assert {r["model_version"] for r in found} == {"a", "b"}


def test_later_scores_get_the_value_of_their_run(spark):
    schema = "model_version string, from_probability double, to_probability double, scores long, corrected_probability double"
    correction = spark.createDataFrame([("a", 0.2, 0.4, 5, 0.1), ("a", 0.4004, 0.4004, 1, 0.5), ("a", 0.9, 1.0, 5, 0.8)], schema)
    asked = [0.0, 0.2, 0.4003, 0.4004, 0.45, 0.9, 1.0, None, float("nan"), 2.0]
    rows = [("a", i, p) for i, p in enumerate(asked)] + [("unknown", 99, 0.5)]
    found = correct_scores(spark.createDataFrame(rows, SCORES), correction).orderBy("request_id").collect()
    assert [r["corrected_probability"] for r in found] == [0.1, 0.1, 0.1, 0.5, 0.5, 0.8, 0.8, None, None, None, None]


def test_correction_keeps_the_number_of_returns(spark, tables):
    for version, runs in groupby(sorted(map(tuple, score_reports.calibrate_scores(spark, tables).collect())), key=lambda r: r[0]):
        runs = list(runs)
        assert all(a[4] < b[4] and a[2] < b[1] for a, b in zip(runs, runs[1:]))
        total = sum(r[3] * r[4] for r in runs)
        assert abs(total - round(total)) < 1e-6


def test_faster_delivery_brings_fewer_returns(spark, tables):
    rows = request_model.delivery_time_what_if(spark, tables).collect()
    by_category = {}
    for r in rows:
        assert 0 <= r["expected_returns"] <= r["requests"]
        by_category.setdefault(r["category_key"], []).append((r["delivery_time_days"], r["requests"]))
    for found in by_category.values():
        assert sorted(d for d, _ in found) == list(range(1, 22)) and len({n for _, n in found}) == 1
    share = lambda low, high: (
        sum(r["expected_returns"] for r in rows if low <= r["delivery_time_days"] <= high)
        / sum(r["requests"] for r in rows if low <= r["delivery_time_days"] <= high)
    )
    assert share(12, 21) >= share(1, 9) + 0.3
