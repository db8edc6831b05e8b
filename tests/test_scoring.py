import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnrisk.operators import scoring
from returnrisk.plans import jobs
from returnrisk.operators.training import ForestParams

REQ = "request_id long, product_id string, category string, price double, customer_id string, " \
      "customer_type string, delivery_time_days int, payment_method string, quantity int"


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_conform_names_missing_and_extra_columns(spark):
    df = _requests(spark, [(1, "P1", "Shoes", 9.9, "C1", "New", 3, "card", 1)])
    with pytest.raises(ValueError, match="quantity"):
        scoring.conform_requests(df.drop("quantity"), keys=["request_id"])
    with pytest.raises(ValueError, match="coupon"):
        scoring.conform_requests(df.withColumn("coupon", F.lit(1)), keys=["request_id"])


def test_conform_accepts_any_order_and_keeps_values(spark):
    df = _requests(spark, [(1, " P1", "shoes ", None, "C1", "New", 3, "Card", 1)])
    reordered = df.select(*reversed(df.columns))
    out = scoring.conform_requests(reordered, keys=["request_id"]).collect()[0]
    assert tuple(out) == (1, " P1", "shoes ", None, "C1", "New", 3, "Card", 1)


def test_predictor_values_pass_through_unchecked(spark):
    # Invented requests, including out-of-range delivery times.
    df = _requests(spark, [(1, "P1", "A", 1.0, "C1", "New", -1, "card", 1), (2, "P2", "A", 1.0, "C2", "New", 21, "card", 3),
                           (3, "P3", "A", 1.0, "C3", "New", None, "card", 3), (4, "P4", "A", 1.0, "C4", "New", 10, "card", None)])
    col = F.col("delivery_time_days") / 20.0 + F.when(F.col("quantity") > 2, 0.1).otherwise(0.0)
    by_col = {r["request_id"]: r["return_probability"] for r in scoring.score_with_predictor(df, col).collect()}
    assert by_col[1] == pytest.approx(-0.05) and by_col[2] == pytest.approx(1.15) and by_col[3] is None
    assert by_col[4] == pytest.approx(0.5)

    def batch(rows: pd.DataFrame) -> pd.Series:
        return rows["delivery_time_days"] / 20.0 + (rows["quantity"].fillna(0) > 2) * 0.1

    by_pandas = {r["request_id"]: r["return_probability"] for r in scoring.score_with_predictor(df, batch).collect()}
    assert by_pandas[1] == pytest.approx(by_col[1]) and by_pandas[2] == pytest.approx(by_col[2])


def test_scoring_keeps_rows_schema_and_handles_unseen(spark, tables):
    reqs = spark.read.parquet(f"{tables}/score_requests.parquet")
    outs = spark.read.parquet(f"{tables}/request_outcomes.parquet")
    labelled = jobs.request_rows(reqs, outs)
    model = jobs.fit_request_model(labelled, ForestParams(num_trees=20, max_depth=5))
    keys, carried = ["request_id"], ["requested_at", "received_at"]
    scored = scoring.score_returns(model, reqs, keys, carried)
    assert scored.count() == reqs.count()
    assert scored.where("return_probability IS NULL OR return_probability < 0 OR return_probability > 1").count() == 0
    assert scored.groupBy("request_id").agg(F.countDistinct("return_probability").alias("n")).where("n > 1").count() == 0
    empty = scoring.score_returns(model, reqs.limit(0), keys, carried)
    assert empty.columns == ["request_id", "product_id", "customer_id", "return_probability"]
    assert empty.count() == 0
    odd = _requests(spark, [(1, None, None, None, None, None, None, None, None),
                            (2, "P9", "Automotive", 5.0, "C9", "Gold", 30, "crypto", 0)])
    probs = [r["return_probability"] for r in scoring.score_returns(model, odd.withColumn("requested_at", F.current_timestamp()).withColumn("received_at", F.current_timestamp()), keys, carried).collect()]
    assert all(p is not None and 0 <= p <= 1 for p in probs)


def test_batch_scoring_checks_the_stored_signature(spark, tables, scratch):
    reqs = spark.read.parquet(f"{tables}/score_requests.parquet")
    outs = spark.read.parquet(f"{tables}/request_outcomes.parquet")
    model, result = jobs.train_request_model(
        spark, reqs, outs, f"{scratch}/models", f"{scratch}/runs", ForestParams(num_trees=5, max_depth=3)
    )
    out = jobs.batch_score_requests(spark, reqs, result["model_location"], f"{scratch}/pred")
    assert spark.read.parquet(out).count() == reqs.count()
    with pytest.raises(ValueError, match="payment_method"):
        jobs.batch_score_requests(spark, reqs.drop("payment_method"), result["model_location"], f"{scratch}/pred2")
    with pytest.raises(ValueError, match="coupon"):
        jobs.batch_score_requests(spark, reqs.withColumn("coupon", F.lit(1)), result["model_location"], f"{scratch}/pred3")


def test_conform_names_a_field_of_the_wrong_type(spark):
    df = _requests(spark, [(1, "P1", "Shoes", 9.9, "C1", "New", 3, "card", 1)])
    with pytest.raises(ValueError, match="price"):
        scoring.conform_requests(df.withColumn("price", F.lit("cheap")), keys=["request_id"])
    widened = scoring.conform_requests(df.withColumn("quantity", F.col("quantity").cast("long")), keys=["request_id"])
    assert dict(widened.dtypes)["quantity"] == "int"


def test_fractional_quantity_is_refused(spark, tables):
    given = spark.read.parquet(f"{tables}/score_requests.parquet").select("request_id", *scoring.REQUEST_FIELDS)
    with pytest.raises(ValueError, match="quantity"):
        scoring.conform_requests(given.withColumn("quantity", F.lit(2.9)))
