"""Physical plans: pruned scans, no needless shuffles, no Python on the row path."""

from pyspark.sql import functions as F

from returnrisk.plans import jobs, sales_reports
from returnrisk.sources import csv_files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_scan_reads_two_columns(spark, tables):
    plan = _plan(sales_reports.derive_return_label(spark, tables))
    assert "ReadSchema: struct<sale_id:bigint,refunded_item_count:int>" in plan


def test_cleaning_has_no_shuffle(spark, tables):
    plan = _plan(sales_reports.drop_incomplete_rows(spark, tables))
    assert "Exchange" not in plan


def test_feature_table_stays_in_the_jvm(spark, tables):
    plan = _plan(sales_reports.build_feature_table(spark, tables))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_aggregate_before_shuffling(spark, tables):
    plan = _plan(sales_reports.return_rate_by_category(spark, tables))
    assert "partial_count" in plan


def test_typed_csv_read_has_no_shuffle(spark, scratch):
    path = f"{scratch}/x.csv"
    with open(path, "w") as f:
        f.write("a,b\n1,2\n")
    plan = _plan(csv_files.read_csv_typed(spark, path, csv_files.StructType.fromDDL("a int, b int")).where(F.col("a") > 0))
    assert "Exchange" not in plan


def test_split_needs_no_shuffle(spark, tables):
    from returnrisk.operators import sampling

    df = sampling.train_test_split(spark.read.parquet(f"{tables}/product_sales.parquet"), "sale_id")
    assert "Exchange" not in _plan(df)
    assert jobs.SOURCE_KEY == "source_key"


def test_scoring_plan_has_no_python(spark, tables):
    from returnrisk.operators import scoring
    from returnrisk.operators.training import ForestParams

    reqs = spark.read.parquet(f"{tables}/score_requests.parquet")
    labelled = jobs.request_rows(reqs, spark.read.parquet(f"{tables}/request_outcomes.parquet"))
    model = jobs.fit_request_model(labelled, ForestParams(num_trees=5, max_depth=3))
    plan = _plan(scoring.score_returns(model, reqs, ["request_id"], ["requested_at", "received_at"]))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "Exchange" not in plan
