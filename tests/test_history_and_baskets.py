"""Request histories, products kept together and quarterly backtests against plain Python versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from returnrisk.operators import artifacts, baskets, history
from returnrisk.operators.training import ForestParams
from returnrisk.plans import jobs

START = dt.datetime(2025, 1, 1)
REQUESTS = "request_id long, customer_id string, product_id string, requested_at timestamp_ntz"
OUTCOMES = "request_id long, returned int, refunded_item_count int, observed_at timestamp_ntz, source string"


def _feed(rnd, count=120, hours=200):
    """Made-up requests and outcomes on few moments, so that many times are equal."""
    at = lambda: START + dt.timedelta(hours=rnd.randrange(hours))
    requests = [(i, rnd.choice(["C1", "C2", "C3", None]), rnd.choice(["P1", "P2", None]), at()) for i in range(count)]
    outcomes = [(rnd.randrange(count + 5), rnd.randrange(2), None, at(), rnd.choice("ab")) for _ in range(2 * count)]
    return requests + requests[:9], outcomes + outcomes[:9]


def _history(requests, outcomes):
    requests = {r[0]: r for r in requests}
    out = {}
    for i, *ids, made in requests.values():
        row = []
        for column, subject in enumerate(ids, 1):
            known = {}
            for other, returned, _, seen, source in outcomes:
                if other != i and other in requests and requests[other][column] == subject and seen < made:
                    # The latest counts, then the source first in order, then a return.
                    rank = (seen, -ord(source), returned)
                    known[other] = max(known.get(other, (dt.datetime.min,)), rank)
            row += [None, None] if subject is None else [len(known), sum(r[2] for r in known.values())]
        out[i] = tuple(row)
    return out


@pytest.mark.parametrize("part_events", [history.PART_EVENTS, 7])
def test_history_is_what_was_known_then(spark, part_events):
    requests, outcomes = _feed(random.Random(1))
    found = history.request_history(
        spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(outcomes, OUTCOMES), part_events
    )
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == _history(requests, outcomes)


def test_later_observations_never_change_a_history(spark):
    requests, outcomes = _feed(random.Random(2))
    moment = START + dt.timedelta(hours=100)
    table = spark.createDataFrame(requests, REQUESTS)
    early = [o for o in outcomes if o[3] < moment]
    before, after = (
        {tuple(r) for r in history.request_history(table, spark.createDataFrame(o, OUTCOMES))
         .join(table.where(F.col("requested_at") <= F.lit(moment)), "request_id", "left_semi").collect()}
        for o in (early, outcomes)
    )
    assert before == after and len(before) > 40


@pytest.mark.parametrize("order_items", [baskets.ORDER_ITEMS, 3])
def test_kept_together(spark, order_items):
    rnd = random.Random(3)
    # Made-up sales; one order holds most items.
    rows = [(rnd.choice(["T0", "T0", *[f"T{i}" for i in range(30)], None]), rnd.choice([*range(25), None]), rnd.choice([0, None, -1, 0, 0, 2])) for _ in range(400)]
    rows += rows[:50]
    returned = defaultdict(bool)
    for order, item, count in rows:
        if order is not None and item is not None:
            returned[order, item] |= (count or 0) > 0
    kept = defaultdict(set)
    for (order, item), back in returned.items():
        if not back:
            kept[order].add(item)
    pairs = Counter(pair for items in kept.values() for pair in permutations(items, 2))
    expected = []
    for item in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == item)[:5]
        expected += [(item, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "transaction_id string, item_id long, refunded_item_count int")
    assert sorted(map(tuple, baskets.kept_together(table, order_items=order_items).collect())) == sorted(expected)


def _labelled_requests(rnd, count):
    """Made-up requests over 2025; long deliveries come back."""
    rows, outcomes = [], []
    for i in range(count):
        made = START + dt.timedelta(hours=rnd.randrange(24 * 360))
        days = rnd.randrange(1, 21)
        rows.append((i, "P1", rnd.choice(["Toys", None]), 9.5, "C1", "New", days, "card", 1, made, made))
        outcomes.append((i, int(days > 10), None, made + dt.timedelta(days=rnd.randrange(1, 80)), "carrier"))
    fields = "product_id string, category string, price double, customer_id string, customer_type string"
    more = "delivery_time_days int, payment_method string, quantity int, requested_at timestamp_ntz, received_at timestamp_ntz"
    return rows, outcomes, f"request_id long, {fields}, {more}"


def test_backtest_learns_from_the_past_only(spark, scratch):
    requests, outcomes, schema = _labelled_requests(random.Random(4), 400)
    # Every outcome is corrected after the year: the model must not learn from that, but is judged by it.
    late = dt.datetime(2026, 6, 1)
    corrected = outcomes + [(i, 1 - returned, None, late, "carrier") for i, returned, *_ in outcomes]
    table = spark.createDataFrame(requests, schema)
    params = ForestParams(num_trees=5, max_depth=3)
    run = lambda feed, log: jobs.backtest_request_model(spark, table, spark.createDataFrame(feed, OUTCOMES), f"{scratch}/{log}", params)
    plain, turned = run(outcomes, "plain"), run(corrected, "turned")

    quarters = [dt.date(2025, m, 1) for m in (1, 4, 7, 10)]
    assert [r["quarter_start"] for r in plain] == quarters
    for r, t in zip(plain, turned, strict=True):
        start = dt.datetime.combine(r["quarter_start"], dt.time())
        known = [o for q, o in zip(requests, outcomes, strict=True) if q[9] < start and o[3] < start]
        tested = [o for q, o in zip(requests, outcomes, strict=True) if start <= q[9] and (q[9].month - 1) // 3 == (start.month - 1) // 3]
        assert (r["n_train"], r["n_test"], r["n_test_positive"]) == (len(known), len(tested), sum(o[1] for o in tested))
        assert (t["n_train"], t["n_test"], t["n_test_positive"]) == (len(known), len(tested), len(tested) - sum(o[1] for o in tested))
    assert (plain[0]["n_train"], plain[0]["accuracy"], plain[0]["auc"]) == (0, None, None)
    assert all(r["auc"] > 0.95 and t["auc"] < 0.05 for r, t in zip(plain[1:], turned[1:], strict=True))
    log = artifacts.read_run_log(spark, f"{scratch}/plain").collect()
    assert sorted(r["n_train"] for r in log) == [r["n_train"] for r in plain[1:]]
    assert {r["experiment"] for r in log} == {jobs.BACKTEST_EXPERIMENT}
