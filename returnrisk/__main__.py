"""Command line: ``spark-submit -m returnrisk <command> ...`` or ``python -m returnrisk``.

Commands:

- ``train SOURCE ROOT``: land the CSV export under SOURCE, clean it, build
  features and train, keeping every stage under ROOT (resumes finished
  stages; ``--force`` reruns all).
- ``train-requests TABLES ROOT``: train the request model on the requests
  and outcomes of a table folder and store it under ROOT.
- ``score REQUESTS MODEL OUT``: score a Parquet table of requests with a
  stored request model and write the predictions.
- ``report NAME TABLES OUT``: run a named report over a folder of tables and
  write it as Parquet (``--explain`` prints its physical plan instead).
"""

from __future__ import annotations

import argparse
import json
import sys

from returnrisk.operators.training import ForestParams
from returnrisk.plans import jobs, request_model, sales_model, sales_reports, score_reports
from returnrisk.session import build_session
from returnrisk.sources.parquet import write_parquet
from returnrisk.sources.tables import OUTCOMES, REQUESTS, read_table

REPORT_MODULES = (sales_reports, request_model, score_reports, sales_model)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="returnrisk")
    parser.add_argument("--master", default=None, help="Spark master (spark-submit sets it)")
    sub = parser.add_subparsers(dest="command", required=True)

    train = sub.add_parser("train")
    train.add_argument("source")
    train.add_argument("root")
    train.add_argument("--trees", type=int, default=100)
    train.add_argument("--depth", type=int, default=10)
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--force", action="store_true")

    train_requests = sub.add_parser("train-requests")
    train_requests.add_argument("tables")
    train_requests.add_argument("root")
    train_requests.add_argument("--trees", type=int, default=100)
    train_requests.add_argument("--depth", type=int, default=5)
    train_requests.add_argument("--seed", type=int, default=42)

    score = sub.add_parser("score")
    score.add_argument("requests")
    score.add_argument("model")
    score.add_argument("out")

    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("tables")
    report.add_argument("out", nargs="?", help="Parquet location; omit with --explain")
    report.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "train":
        params = ForestParams(num_trees=args.trees, max_depth=args.depth, seed=args.seed)
        result = jobs.run_training_job(spark, args.source, jobs.TrainingLocations.under(args.root), params, args.force)
        print(json.dumps(result))
    elif args.command == "train-requests":
        params = ForestParams(num_trees=args.trees, max_depth=args.depth, seed=args.seed)
        reqs = read_table(spark, args.tables, REQUESTS)
        outs = read_table(spark, args.tables, OUTCOMES)
        root = args.root.rstrip("/")
        _, result = jobs.train_request_model(spark, reqs, outs, f"{root}/models", f"{root}/runs", params)
        print(json.dumps(result))
    elif args.command == "score":
        print(jobs.batch_score_requests(spark, spark.read.parquet(args.requests), args.model, args.out))
    else:
        df = find_report(args.name)(spark, args.tables)
        if args.explain:
            df.explain("formatted")
        else:
            if not args.out:
                raise SystemExit("report needs an output location unless --explain is given")
            write_parquet(df, args.out)
            print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
