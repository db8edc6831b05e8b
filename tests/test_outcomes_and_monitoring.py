from datetime import datetime

from returnrisk.operators import monitoring, outcomes

T1, T2 = datetime(2025, 1, 1, 10), datetime(2025, 1, 2, 10)
OUT = "request_id long, returned int, refunded_item_count int, observed_at timestamp_ntz, source string"


def test_latest_outcome_ties(spark):
    # Made-up outcome rows for the test.
    rows = [
        (1, 0, 0, T1, "carrier"),
        (1, 1, 2, T2, "warehouse"),  # later wins
        (2, 0, 0, T2, "warehouse"),
        (2, 1, 1, T2, "carrier"),  # same time: source ascending wins
        (3, 0, None, T1, "carrier"),
        (3, 1, None, T1, "carrier"),  # same time and source: returned=1 wins
    ]
    got = {r["request_id"]: r for r in outcomes.latest_outcome(spark.createDataFrame(rows, OUT)).collect()}
    assert (got[1]["returned"], got[1]["versions"]) == (1, 2)
    assert got[2]["source"] == "carrier"
    assert got[3]["returned"] == 1 and got[3]["refunded_item_count"] is None


def test_range_audit_does_not_count_nan_as_above_one(spark):
    # Made-up stored scores for the test.
    rows = [(1, 1, "P", "C", float("nan"), "m", T1), (2, 1, None, "C", 1.5, "m", T1),
            (3, 2, "P", "C", -0.1, "m", T1), (4, 3, "P", "C", None, "m", T1), (5, 3, "P", "C", 0.5, "m", T2)]
    scores = spark.createDataFrame(
        rows, "score_id long, request_id long, product_id string, customer_id string, return_probability double, "
              "model_version string, scored_at timestamp_ntz")
    a = monitoring.prediction_range_audit(scores).collect()[0]
    assert (a["scores"], a["nulls"], a["nans"], a["below_zero"], a["above_one"], a["missing_ids"]) == (5, 1, 1, 1, 1, 1)
    latest = {r["request_id"]: r for r in monitoring.latest_score_per_request(scores).collect()}
    assert latest[1]["score_id"] == 2 and latest[1]["times_scored"] == 2
    assert latest[3]["score_id"] == 5


def test_epoch_micros_ignores_session_zone(spark):
    from returnrisk.functions.columns import epoch_micros

    df = spark.createDataFrame([(datetime(2024, 3, 31, 2, 30, 0, 123456),)], "t timestamp_ntz")
    expected = int((datetime(2024, 3, 31, 2, 30, 0, 123456) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + 123456
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Paris", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(epoch_micros("t")).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
