from returnrisk.__main__ import find_report, main


def test_report_command_writes_parquet(spark, tables, scratch):
    out = f"{scratch}/rates"
    assert main(["report", "return_rate_by_category", tables, out]) == 0
    assert spark.read.parquet(out).count() == find_report("return_rate_by_category")(spark, tables).count()


def test_train_requests_then_score(spark, data_root, scratch):
    import os

    tables = os.path.join(data_root, "sf0.001")
    assert main(["train-requests", tables, f"{scratch}/req", "--trees", "5", "--depth", "3"]) == 0
    out = f"{scratch}/pred"
    assert main(["score", f"{tables}/score_requests.parquet", f"{scratch}/req/models/current", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tables}/score_requests.parquet").count()
