"""Plain SQL statements of what the request and stored-score reports compute."""

from __future__ import annotations

from returnrisk.plans.sales_sql import CLEANED_CTE

# The valid outcome per request: latest observed_at, then source ascending, then returned=1 first.
LATEST_CTE = """latest AS (
  SELECT request_id, returned, refunded_item_count, observed_at, source, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, source ASC, returned DESC) AS rn,
              CAST(count(*) OVER (PARTITION BY request_id) AS BIGINT) AS versions
    FROM request_outcomes) WHERE rn = 1)"""

TRAINING_CTE = f"""{LATEST_CTE},
reqs AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
labelled AS (
  SELECT r.request_id, r.product_id, r.category, r.price, r.customer_id, r.customer_type,
         r.delivery_time_days, r.payment_method, r.quantity, CAST(l.returned AS INTEGER) AS y
  FROM reqs r JOIN latest l ON l.request_id = r.request_id)"""

LATEST_REQUEST_OUTCOME_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

REQUEST_TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM labelled"

CONFORM_REQUESTS_SQL = """
SELECT request_id, product_id, category, price, customer_id, customer_type, delivery_time_days,
       payment_method, quantity, requested_at, received_at
FROM score_requests
"""

RETURN_RATE_BY_DELIVERY_TIME_SQL = f"""
WITH {TRAINING_CTE}
SELECT delivery_time_days, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS returned,
       count(*) FILTER (WHERE y = 1) / count(*) AS return_rate
FROM labelled GROUP BY delivery_time_days
"""

RETURN_RATE_BY_CUSTOMER_TYPE_SQL = f"""
WITH {TRAINING_CTE}
SELECT customer_type, payment_method, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS returned,
       count(*) FILTER (WHERE y = 1) / count(*) AS return_rate
FROM labelled GROUP BY customer_type, payment_method
"""

UNSEEN_REQUEST_CATEGORIES_SQL = f"""
WITH {CLEANED_CTE}
SELECT category, CAST(count(*) AS BIGINT) AS requests FROM score_requests
WHERE category IS NULL OR category NOT IN (SELECT category FROM cleaned)
GROUP BY category
"""

CATEGORY_SHARE_DRIFT_SQL = """
WITH s AS (SELECT lower(trim(category)) AS k FROM (SELECT DISTINCT ON (sale_id) * FROM product_sales)),
r AS (SELECT lower(trim(category)) AS k FROM (SELECT DISTINCT ON (request_id) * FROM score_requests)),
ss AS (SELECT k, count(*) / (SELECT count(*) FROM s) AS sales_share FROM s GROUP BY k),
rs AS (SELECT k, count(*) / (SELECT count(*) FROM r) AS request_share FROM r GROUP BY k)
SELECT coalesce(ss.k, rs.k) AS category_key,
       CAST(coalesce(sales_share, 0) AS DOUBLE) AS sales_share,
       CAST(coalesce(request_share, 0) AS DOUBLE) AS request_share,
       CAST(coalesce(request_share, 0) AS DOUBLE) - CAST(coalesce(sales_share, 0) AS DOUBLE) AS difference
FROM ss FULL OUTER JOIN rs ON ss.k IS NOT DISTINCT FROM rs.k
"""

ENCODE_REQUESTS_KEEP_UNSEEN_SQL = f"""
WITH {CLEANED_CTE},
counts AS (SELECT category AS value, count(*) AS n FROM cleaned GROUP BY category),
dict AS (SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx FROM counts)
SELECT r.request_id, r.category, coalesce(d.idx, CAST((SELECT count(*) FROM dict) AS DOUBLE)) AS category_idx
FROM score_requests r LEFT JOIN dict d ON d.value = r.category
"""

SCORE_WITH_PREDICTOR_SQL = """
SELECT request_id, product_id, customer_id,
       delivery_time_days / 20.0 + CASE WHEN quantity > 2 THEN 0.1 ELSE 0.0 END AS return_probability
FROM score_requests
"""

VALID_SCORES_CTE = f"""{LATEST_CTE},
valid AS (
  SELECT s.model_version, s.return_probability AS p, CAST(l.returned AS INTEGER) AS y
  FROM scored_returns s JOIN latest l ON l.request_id = s.request_id
  WHERE s.return_probability IS NOT NULL AND NOT isnan(s.return_probability)
    AND s.return_probability >= 0 AND s.return_probability <= 1)"""

PREDICTION_RANGE_AUDIT_SQL = """
SELECT model_version, CAST(count(*) AS BIGINT) AS scores,
       CAST(count(*) FILTER (WHERE return_probability IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(return_probability)) AS BIGINT) AS nans,
       CAST(count(*) FILTER (WHERE NOT isnan(return_probability) AND return_probability < 0) AS BIGINT) AS below_zero,
       CAST(count(*) FILTER (WHERE NOT isnan(return_probability) AND return_probability > 1) AS BIGINT) AS above_one,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR customer_id IS NULL) AS BIGINT) AS missing_ids
FROM scored_returns GROUP BY model_version
"""

LATEST_SCORE_PER_REQUEST_SQL = """
SELECT request_id, score_id, model_version, return_probability, scored_at, times_scored FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, score_id DESC) AS rn,
            CAST(count(*) OVER (PARTITION BY request_id) AS BIGINT) AS times_scored
  FROM scored_returns) WHERE rn = 1
"""

CALIBRATION_BY_DECILE_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_version, CAST(least(floor(p * 10), 9) AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS scores,
       avg(p) AS mean_probability, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM valid GROUP BY 1, 2
"""

BRIER_SCORE_BY_MODEL_SQL = f"""
WITH {VALID_SCORES_CTE},
agg AS (SELECT model_version, CAST(count(*) AS BIGINT) AS scores, avg((p - y) * (p - y)) AS brier
        FROM valid GROUP BY model_version)
SELECT model_version, scores, brier, CAST(row_number() OVER (ORDER BY brier, model_version) AS INTEGER) AS rank
FROM agg
"""

# Query name to the statement stating its result.
REQUEST_SQL = {
    "latest_request_outcome": LATEST_REQUEST_OUTCOME_SQL,
    "request_training_set": REQUEST_TRAINING_SET_SQL,
    "conform_requests": CONFORM_REQUESTS_SQL,
    "return_rate_by_delivery_time": RETURN_RATE_BY_DELIVERY_TIME_SQL,
    "return_rate_by_customer_type": RETURN_RATE_BY_CUSTOMER_TYPE_SQL,
    "unseen_request_categories": UNSEEN_REQUEST_CATEGORIES_SQL,
    "category_share_drift": CATEGORY_SHARE_DRIFT_SQL,
    "encode_requests_keep_unseen": ENCODE_REQUESTS_KEEP_UNSEEN_SQL,
    "score_with_predictor": SCORE_WITH_PREDICTOR_SQL,
    "prediction_range_audit": PREDICTION_RANGE_AUDIT_SQL,
    "latest_score_per_request": LATEST_SCORE_PER_REQUEST_SQL,
    "calibration_by_decile": CALIBRATION_BY_DECILE_SQL,
    "brier_score_by_model": BRIER_SCORE_BY_MODEL_SQL,
}

REQUEST_FEATURE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_requests),
t AS (SELECT *, epoch_us(requested_at) AS ts FROM r),
b AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM t),
p AS (SELECT t.*, CASE WHEN (ts - t0) * 4 < (t1 - t0) THEN 'early'
                       WHEN (t1 - ts) * 4 <= (t1 - t0) THEN 'late' END AS period FROM t, b),
bins AS (
  SELECT period, 'category' AS feature, coalesce(lower(trim(category)), '<null>') AS bin FROM p
  UNION ALL SELECT period, 'customer_type', coalesce(customer_type, '<null>') FROM p
  UNION ALL SELECT period, 'payment_method', coalesce(lower(trim(payment_method)), '<null>') FROM p
  UNION ALL SELECT period, 'delivery_time_days', coalesce(CAST(delivery_time_days AS VARCHAR), '<null>') FROM p
  UNION ALL SELECT period, 'quantity', coalesce(CAST(quantity AS VARCHAR), '<null>') FROM p
  UNION ALL SELECT period, 'price_band', coalesce(CAST(CAST(floor(log2(price + 1)) AS BIGINT) AS VARCHAR), '<null>') FROM p),
counts AS (SELECT feature, period, bin, count(*) AS n FROM bins WHERE period IS NOT NULL GROUP BY 1, 2, 3),
shares AS (SELECT feature, period, bin, n / sum(n) OVER (PARTITION BY feature, period) AS share FROM counts),
e AS (SELECT feature, bin, share AS e FROM shares WHERE period = 'early'),
l AS (SELECT feature, bin, share AS l FROM shares WHERE period = 'late'),
j AS (SELECT coalesce(e.feature, l.feature) AS feature,
             greatest(coalesce(e, 0), 0.0001) AS e, greatest(coalesce(l, 0), 0.0001) AS l
      FROM e FULL OUTER JOIN l ON e.feature = l.feature AND e.bin = l.bin)
SELECT feature, CAST(count(*) AS BIGINT) AS bins, sum((l - e) * ln(l / e)) AS psi, sum((l - e) * ln(l / e)) > 0.2 AS drifted
FROM j GROUP BY feature
"""

REQUEST_SQL["request_feature_drift"] = REQUEST_FEATURE_DRIFT_SQL

MODEL_VERSION_SCORECARD_SQL = f"""
WITH {VALID_SCORES_CTE},
ranked AS (SELECT *, rank() OVER (PARTITION BY model_version ORDER BY p)
                     + (count(*) OVER (PARTITION BY model_version, p) - 1) / 2.0 AS mid_rank FROM valid),
agg AS (SELECT model_version, CAST(count(*) AS BIGINT) AS scores,
               CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
               avg(CASE WHEN CAST(p >= 0.5 AS INTEGER) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
               avg((p - y) * (p - y)) AS brier,
               sum(mid_rank) FILTER (WHERE y = 1) AS rank_sum
        FROM ranked GROUP BY model_version)
SELECT model_version, scores, positives, accuracy, brier,
       CASE WHEN positives > 0 AND positives < scores
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (scores - positives)) END AS auc
FROM agg
"""

REQUEST_SQL["model_version_scorecard"] = MODEL_VERSION_SCORECARD_SQL

RETURN_REASON_MIX_SQL = f"""
WITH {LATEST_CTE},
months AS (SELECT DISTINCT request_id, CAST(date_trunc('month', requested_at) AS DATE) AS month FROM score_requests),
counts AS (SELECT m.month, l.source, CAST(count(*) AS BIGINT) AS returns
           FROM latest l JOIN months m ON m.request_id = l.request_id WHERE l.returned = 1 GROUP BY 1, 2)
SELECT month, source, returns, returns / sum(returns) OVER (PARTITION BY month) AS share_of_month FROM counts
"""

SCORE_LATENCY_REPORT_SQL = """
WITH arrived AS (SELECT DISTINCT request_id, received_at FROM score_requests),
j AS (SELECT s.model_version, (epoch_us(s.scored_at) - epoch_us(a.received_at)) / 1000000.0 AS lat
      FROM scored_returns s JOIN arrived a ON a.request_id = s.request_id)
SELECT model_version, CAST(count(*) AS BIGINT) AS scores, avg(lat) AS mean_latency_s, max(lat) AS max_latency_s,
       CAST(count(*) FILTER (WHERE lat >= 0 AND lat < 3600) AS BIGINT) AS within_hour,
       CAST(count(*) FILTER (WHERE lat < 0) AS BIGINT) AS before_arrival
FROM j GROUP BY model_version
"""

REQUEST_SQL["return_reason_mix"] = RETURN_REASON_MIX_SQL
REQUEST_SQL["score_latency_report"] = SCORE_LATENCY_REPORT_SQL

OUTCOME_CORRECTION_REPORT_SQL = f"""
WITH {LATEST_CTE},
firsts AS (
  SELECT request_id, returned AS first_returned, observed_at AS first_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY observed_at, source, returned) AS rn
    FROM request_outcomes) WHERE rn = 1),
j AS (SELECT l.source, l.returned <> f.first_returned AS flip,
             (epoch_us(l.observed_at) - epoch_us(f.first_at)) / 3600000000.0 AS delay
      FROM latest l JOIN firsts f ON f.request_id = l.request_id
      WHERE l.request_id IN (SELECT request_id FROM (SELECT DISTINCT * FROM request_outcomes)
                             GROUP BY request_id HAVING count(*) > 1))
SELECT source, CAST(count(*) AS BIGINT) AS corrected_requests, CAST(count(*) FILTER (WHERE flip) AS BIGINT) AS flipped,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM j GROUP BY source
"""

EXPECTED_REFUND_COST_SQL = """
WITH valid AS (
  SELECT * FROM scored_returns
  WHERE return_probability IS NOT NULL AND NOT isnan(return_probability)
    AND return_probability >= 0 AND return_probability <= 1),
latest AS (SELECT request_id, return_probability FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM valid)
  WHERE rn = 1),
reqs AS (SELECT DISTINCT request_id, category, price, quantity, requested_at FROM score_requests)
SELECT lower(trim(r.category)) AS category_key, CAST(date_trunc('month', r.requested_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS requests, sum(r.price * r.quantity) AS request_value,
       sum(r.price * r.quantity * l.return_probability) AS expected_refund
FROM reqs r JOIN latest l ON l.request_id = r.request_id GROUP BY 1, 2
"""

REQUEST_SQL["outcome_correction_report"] = OUTCOME_CORRECTION_REPORT_SQL
REQUEST_SQL["expected_refund_cost"] = EXPECTED_REFUND_COST_SQL


def _known_of_others(subject: str) -> str:
    """Known outcomes (``n``) and returns (``r``) of the other requests that share ``subject``."""
    return f"""(
  SELECT request_id, CAST(count(*) AS BIGINT) AS n, CAST(sum(returned) AS BIGINT) AS r FROM (
    SELECT a.request_id, o.returned,
           row_number() OVER (PARTITION BY a.request_id, o.request_id
                              ORDER BY o.observed_at DESC, o.source, o.returned DESC) AS rn
    FROM made a JOIN made b ON b.{subject} = a.{subject} AND b.request_id <> a.request_id
    JOIN request_outcomes o ON o.request_id = b.request_id AND o.observed_at < a.requested_at)
  WHERE rn = 1 GROUP BY request_id)"""


REQUEST_HISTORY_FEATURES_SQL = f"""
WITH made AS (SELECT DISTINCT request_id, customer_id, product_id, requested_at FROM score_requests),
c AS {_known_of_others("customer_id")},
p AS {_known_of_others("product_id")}
SELECT made.request_id,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(c.n, 0) END AS customer_outcomes,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(c.r, 0) END AS customer_returns,
       CASE WHEN product_id IS NOT NULL THEN coalesce(p.n, 0) END AS product_outcomes,
       CASE WHEN product_id IS NOT NULL THEN coalesce(p.r, 0) END AS product_returns
FROM made LEFT JOIN c ON c.request_id = made.request_id LEFT JOIN p ON p.request_id = made.request_id
"""

REQUEST_SQL["request_history_features"] = REQUEST_HISTORY_FEATURES_SQL


def _field_fault(field: str, valid: str = "true") -> str:
    """Rows of requests whose ``field`` is missing or breaks its rule."""
    if field in ("price", "delivery_time_days", "quantity"):
        missing = f"{field} IS NULL OR isnan(CAST({field} AS DOUBLE))"
    else:
        missing = f"{field} IS NULL OR trim({field}, E' \\t\\n\\r') = ''"
    return f"""
SELECT request_id, '{field}' AS field, CASE WHEN {missing} THEN 'missing' ELSE 'out_of_range' END AS fault
FROM once WHERE ({missing}) OR NOT ({valid})"""


VALIDATE_REQUESTS_SQL = "WITH once AS (SELECT DISTINCT ON (request_id) * FROM score_requests)" + " UNION ALL ".join([
    _field_fault("product_id"),
    _field_fault("category"),
    _field_fault("price", "price > 0 AND isfinite(price)"),
    _field_fault("customer_id"),
    _field_fault("customer_type"),
    _field_fault("delivery_time_days", "delivery_time_days >= 0"),
    _field_fault("payment_method"),
    _field_fault("quantity", "quantity >= 1"),
])

REQUEST_SQL["validate_requests"] = VALIDATE_REQUESTS_SQL


def _tidy(text: str) -> str:
    return f"trim(regexp_replace({text}, '\\s+', ' ', 'g'))"


CATEGORY_CANONICAL_MAP_SQL = f"""
WITH uses AS (
  SELECT category FROM (SELECT DISTINCT ON (sale_id) * FROM product_sales)
  UNION ALL SELECT category FROM (SELECT DISTINCT ON (request_id) * FROM score_requests)),
spelled AS (
  SELECT category AS spelling, {_tidy("category")} AS tidy, lower({_tidy("category")}) AS k, CAST(count(*) AS BIGINT) AS uses
  FROM uses WHERE {_tidy("category")} <> '' GROUP BY ALL),
listed AS (SELECT lower({_tidy("name")}) AS k, min(category) AS category FROM category_names GROUP BY 1),
common AS (SELECT k, tidy FROM (SELECT k, tidy, sum(uses) AS n FROM spelled GROUP BY ALL)
           QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, tidy) = 1)
SELECT s.spelling, coalesce(l.category, c.tidy) AS canonical, s.uses
FROM spelled s JOIN common c ON c.k = s.k LEFT JOIN listed l ON l.k = s.k
"""

REQUEST_SQL["category_canonical_map"] = CATEGORY_CANONICAL_MAP_SQL
