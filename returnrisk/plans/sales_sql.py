"""Plain SQL statements of what the sales reports compute.

They state each report's result over the raw tables (views named as the
tables) in portable SQL, and serve as an independent check of the DataFrame
code. Split keys use the first 8 hex digits of MD5('42:' || key).
"""

from __future__ import annotations

# Columns of the sales table in order, with the floating-point ones marked.
SALES_COLUMNS = [
    ("sale_id", False),
    ("transaction_id", False),
    ("item_id", False),
    ("item_code", False),
    ("item_name", False),
    ("category", False),
    ("version", False),
    ("buyer_id", False),
    ("sold_at", False),
    ("loaded_at", False),
    ("final_quantity", False),
    ("total_revenue", True),
    ("price_reductions", True),
    ("refunds", True),
    ("final_revenue", True),
    ("sales_tax", True),
    ("overall_revenue", True),
    ("purchased_item_count", False),
    ("refunded_item_count", False),
]


def _missing(name: str, is_double: bool) -> str:
    return f"({name} IS NULL OR isnan({name}))" if is_double else f"({name} IS NULL)"


COMPLETE_ROW = " AND ".join(f"NOT {_missing(n, d)}" for n, d in SALES_COLUMNS)

# Sales rows with no null and no NaN in any column.
CLEANED_CTE = f"cleaned AS (SELECT * FROM product_sales WHERE {COMPLETE_ROW})"

SPLIT_HASH = "CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"

DROP_INCOMPLETE_ROWS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
SELECT sale_id, missing_columns, CAST(len(missing_columns) AS INTEGER) AS n_missing
FROM (
  SELECT sale_id,
         list_filter([{", ".join(f"CASE WHEN {_missing(n, d)} THEN '{n}' END" for n, d in SALES_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS missing_columns
  FROM product_sales
) WHERE len(missing_columns) > 0
"""

_N_MISSING = " + ".join(f"CAST({_missing(n, d)} AS INTEGER)" for n, d in SALES_COLUMNS)

COLUMN_NULL_PROFILE_SQL = "WITH flagged AS (SELECT *, " + _N_MISSING + " AS n_missing FROM product_sales)\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE isnan({n})) AS BIGINT)" if d else "CAST(0 AS BIGINT)")
    + " AS nans, "
    f"CAST(count(*) FILTER (WHERE {_missing(n, d)} AND n_missing = 1) AS BIGINT) AS rows_only_missing_here FROM flagged"
    for n, d in SALES_COLUMNS
)

DEDUPE_SALES_SQL = "SELECT DISTINCT ON (sale_id) * FROM product_sales"

DUPLICATE_SALES_ROWS_SQL = """
SELECT sale_id, CAST(count(*) AS BIGINT) AS copies FROM product_sales GROUP BY sale_id HAVING count(*) > 1
"""

DUPLICATE_REQUESTS_SQL = """
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received_at
FROM score_requests GROUP BY request_id HAVING count(*) > 1
"""

DERIVE_RETURN_LABEL_SQL = """
SELECT sale_id, CAST(CASE WHEN refunded_item_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS y FROM product_sales
"""

SELECT_FEATURES_SQL = f"""
WITH {CLEANED_CTE}
SELECT sale_id, category, version, final_quantity, total_revenue, price_reductions, refunds,
       final_revenue, sales_tax, overall_revenue, purchased_item_count, refunded_item_count
FROM cleaned
"""

# Frequency-ranked dictionaries over cleaned sales: count descending, then value.
DICTIONARY_CTE = f"""{CLEANED_CTE},
pairs AS (SELECT 'category' AS column_name, category AS value FROM cleaned
          UNION ALL SELECT 'version', version FROM cleaned),
counts AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM pairs GROUP BY 1, 2),
dict AS (SELECT column_name, value, row_count,
                CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS idx
         FROM counts)"""

FIT_CATEGORY_INDEX_SQL = f"WITH {DICTIONARY_CTE} SELECT column_name, value, row_count, idx FROM dict"

ENCODED_CTE = f"""{DICTIONARY_CTE},
encoded AS (
  SELECT c.*, CAST(CASE WHEN c.refunded_item_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS y,
         dc.idx AS category_idx, dv.idx AS version_idx
  FROM cleaned c
  JOIN dict dc ON dc.column_name = 'category' AND dc.value = c.category
  JOIN dict dv ON dv.column_name = 'version' AND dv.value = c.version)"""

APPLY_CATEGORY_INDEX_SQL = f"""
WITH {ENCODED_CTE}
SELECT sale_id, category_idx AS category, version_idx AS version FROM encoded
"""

BUILD_FEATURE_TABLE_SQL = f"""
WITH {ENCODED_CTE}
SELECT final_quantity, total_revenue, price_reductions, refunds, final_revenue, sales_tax,
       overall_revenue, purchased_item_count, y, category_idx AS category, version_idx AS version
FROM encoded
"""

PURCHASE_TIME_FEATURE_TABLE_SQL = f"""
WITH {ENCODED_CTE}
SELECT sale_id, total_revenue, price_reductions, purchased_item_count, y,
       category_idx AS category, version_idx AS version
FROM encoded
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {ENCODED_CTE}
SELECT sale_id,
       [CAST(final_quantity AS DOUBLE), total_revenue, price_reductions, refunds, final_revenue, sales_tax,
        overall_revenue, CAST(purchased_item_count AS DOUBLE), category_idx, version_idx] AS features,
       y
FROM encoded
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEANED_CTE}
SELECT sale_id, CASE WHEN {SPLIT_HASH.format(key="sale_id")} % 100 < 20 THEN 'test' ELSE 'train' END AS side
FROM cleaned
"""

TRAIN_TEST_SPLIT_EXACT_SQL = f"""
WITH {CLEANED_CTE},
keys AS (SELECT DISTINCT sale_id FROM cleaned),
hashed AS (SELECT sale_id, {SPLIT_HASH.format(key="sale_id")} AS h FROM keys),
ranked AS (SELECT sale_id, row_number() OVER (ORDER BY h % 100, h, sale_id) AS r FROM hashed)
SELECT sale_id, CASE WHEN r <= ceil(0.2 * (SELECT count(*) FROM keys)) THEN 'test' ELSE 'train' END AS side
FROM ranked
"""

INPUT_EXAMPLE_SQL = f"""
WITH {ENCODED_CTE},
train AS (SELECT DISTINCT ON (sale_id) *, {SPLIT_HASH.format(key="sale_id")} AS h FROM encoded
          WHERE {SPLIT_HASH.format(key="sale_id")} % 100 >= 20)
SELECT CAST(row_number() OVER (ORDER BY h, sale_id) AS INTEGER) AS position,
       final_quantity, total_revenue, price_reductions, refunds, final_revenue, sales_tax, overall_revenue,
       purchased_item_count, category_idx AS category, version_idx AS version
FROM train ORDER BY h, sale_id LIMIT 5
"""

CLASS_BALANCE_REPORT_SQL = f"""
WITH {CLEANED_CTE},
labelled AS (SELECT CAST(CASE WHEN refunded_item_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS y FROM cleaned)
SELECT y, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled GROUP BY y
"""

REFUND_SIGN_AUDIT_SQL = """
SELECT CASE WHEN refunded_item_count IS NULL THEN 'null' WHEN refunded_item_count > 0 THEN 'positive'
            WHEN refunded_item_count = 0 THEN 'zero' ELSE 'negative' END AS sign,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE refunds < 0) AS BIGINT) AS refunds_negative_rows
FROM product_sales GROUP BY 1
"""

ONCE_CTE = "once AS (SELECT DISTINCT ON (sale_id) * FROM product_sales)"
RETURNED = "(refunded_item_count > 0)"
POSITIVE_REFUNDS = "CAST(coalesce(sum(CASE WHEN refunded_item_count > 0 THEN refunded_item_count ELSE 0 END), 0) AS BIGINT)"

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {ONCE_CTE}
SELECT lower(trim(category)) AS category_key, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {RETURNED}) AS BIGINT) AS returned_lines,
       CAST(sum(purchased_item_count) AS BIGINT) AS items_purchased,
       {POSITIVE_REFUNDS} AS items_refunded,
       count(*) FILTER (WHERE {RETURNED}) / count(*) AS return_rate
FROM once GROUP BY 1
"""

RETURN_RATE_BY_VERSION_SQL = f"""
WITH {ONCE_CTE},
agg AS (SELECT version, CAST(count(*) AS BIGINT) AS lines,
               CAST(count(*) FILTER (WHERE {RETURNED}) AS BIGINT) AS returned_lines,
               count(*) FILTER (WHERE {RETURNED}) / count(*) AS return_rate
        FROM once GROUP BY version)
SELECT version, lines, returned_lines, return_rate,
       CAST(CASE WHEN version IS NOT NULL AND lines >= 100 THEN
            row_number() OVER (PARTITION BY (version IS NOT NULL AND lines >= 100) ORDER BY return_rate DESC, version)
       END AS INTEGER) AS rank
FROM agg
"""

MONTHLY_RETURN_TREND_SQL = f"""
WITH {ONCE_CTE}
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {RETURNED}) AS BIGINT) AS returned_lines,
       sum(total_revenue) AS gross,
       -sum(refunds) FILTER (WHERE NOT isnan(refunds)) AS refunded_amount,
       count(*) FILTER (WHERE {RETURNED}) / count(*) AS return_rate
FROM once GROUP BY 1
"""

TOP_RETURNED_ITEMS_SQL = f"""
WITH {ONCE_CTE},
agg AS (SELECT item_id, {POSITIVE_REFUNDS} AS items_refunded, CAST(count(*) AS BIGINT) AS lines
        FROM once WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY items_refunded DESC, item_id) AS INTEGER) AS rank, item_id, items_refunded, lines
FROM agg ORDER BY items_refunded DESC, item_id LIMIT 20
"""

BUYER_RETURN_PROFILE_SQL = f"""
WITH {ONCE_CTE}
SELECT buyer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {RETURNED}) AS BIGINT) AS returned_lines,
       CAST(sum(purchased_item_count) AS BIGINT) AS items_purchased,
       {POSITIVE_REFUNDS} AS items_refunded,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
       count(*) FILTER (WHERE {RETURNED}) / count(*) AS return_rate
FROM once WHERE buyer_id IS NOT NULL GROUP BY buyer_id
"""

ITEM_SALES_SHARE_SQL = f"""
WITH {ONCE_CTE},
agg AS (SELECT item_id, CAST(count(*) AS BIGINT) AS lines FROM once GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, item_id NULLS LAST) AS INTEGER) AS rank, item_id, lines,
       lines / (SELECT count(*) FROM once) AS share
FROM agg ORDER BY lines DESC, item_id NULLS LAST LIMIT 10
"""

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH {ONCE_CTE}
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE loaded_at >= date_trunc('month', sold_at) + INTERVAL 1 MONTH) AS BIGINT) AS late_lines,
       CAST(max(trunc((epoch_us(loaded_at) - epoch_us(sold_at)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM once GROUP BY 1
"""

NORMALIZE_HEADERS_SQL = """
WITH headers AS (
  SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM sales_csv_lines WHERE line_no = 1),
names AS (SELECT UNNEST(range(1, len(parts) + 1)) AS position, UNNEST(parts) AS raw_name FROM headers)
SELECT DISTINCT CAST(position AS INTEGER) AS position, raw_name,
       replace(replace(replace(lower(trim(raw_name)), ' ', '_'), '(', ''), ')', '') AS normalized_name
FROM names
"""

# Query name to the statement stating its result.
SALES_SQL = {
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "quarantine_incomplete_rows": QUARANTINE_INCOMPLETE_ROWS_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "dedupe_sales": DEDUPE_SALES_SQL,
    "duplicate_sales_rows": DUPLICATE_SALES_ROWS_SQL,
    "duplicate_requests": DUPLICATE_REQUESTS_SQL,
    "derive_return_label": DERIVE_RETURN_LABEL_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "fit_category_index": FIT_CATEGORY_INDEX_SQL,
    "apply_category_index": APPLY_CATEGORY_INDEX_SQL,
    "build_feature_table": BUILD_FEATURE_TABLE_SQL,
    "purchase_time_feature_table": PURCHASE_TIME_FEATURE_TABLE_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "train_test_split_exact": TRAIN_TEST_SPLIT_EXACT_SQL,
    "input_example": INPUT_EXAMPLE_SQL,
    "class_balance_report": CLASS_BALANCE_REPORT_SQL,
    "refund_sign_audit": REFUND_SIGN_AUDIT_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "return_rate_by_version": RETURN_RATE_BY_VERSION_SQL,
    "monthly_return_trend": MONTHLY_RETURN_TREND_SQL,
    "top_returned_items": TOP_RETURNED_ITEMS_SQL,
    "buyer_return_profile": BUYER_RETURN_PROFILE_SQL,
    "item_sales_share": ITEM_SALES_SHARE_SQL,
    "late_arrivals_by_month": LATE_ARRIVALS_BY_MONTH_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
}

BUYER_RETURN_SEGMENTS_SQL = f"""
WITH {ONCE_CTE},
per_buyer AS (SELECT buyer_id, count(*) AS lines, count(*) FILTER (WHERE {RETURNED}) AS returned_lines
              FROM once WHERE buyer_id IS NOT NULL GROUP BY buyer_id)
SELECT CASE WHEN lines = 1 THEN '1' WHEN lines <= 4 THEN '2-4' WHEN lines <= 19 THEN '5-19' ELSE '20+' END AS band,
       CAST(count(*) AS BIGINT) AS buyers, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(returned_lines) AS BIGINT) AS returned_lines,
       sum(returned_lines) / sum(lines) AS return_rate,
       sum(returned_lines) / (SELECT sum(returned_lines) FROM per_buyer) AS share_of_returns
FROM per_buyer GROUP BY 1
"""

SALES_SQL["buyer_return_segments"] = BUYER_RETURN_SEGMENTS_SQL

KEPT_TOGETHER_ITEMS_SQL = """
WITH kept AS (
  SELECT transaction_id, item_id FROM product_sales WHERE transaction_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY ALL HAVING count(*) FILTER (WHERE refunded_item_count > 0) = 0),
pairs AS (
  SELECT a.item_id, b.item_id AS recommended_item_id, CAST(count(*) AS BIGINT) AS orders
  FROM kept a JOIN kept b ON b.transaction_id = a.transaction_id AND b.item_id <> a.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY orders DESC, recommended_item_id) AS INTEGER) AS rank,
       recommended_item_id, orders
FROM pairs QUALIFY rank <= 5
"""

SALES_SQL["kept_together_items"] = KEPT_TOGETHER_ITEMS_SQL

REFUND_COST_PER_SALE_SQL = """
WITH once AS (SELECT DISTINCT ON (sale_id) * FROM product_sales WHERE refunded_item_count > 0),
prices AS (SELECT DISTINCT ON (item_id) item_id, CASE WHEN NOT isnan(list_price) THEN list_price END AS list_price
           FROM item_catalogue)
SELECT s.sale_id, s.item_id, s.refunded_item_count, p.list_price, p.list_price * s.refunded_item_count AS refund_cost
FROM once s LEFT JOIN prices p ON p.item_id = s.item_id
"""

SALES_SQL["refund_cost_per_sale"] = REFUND_COST_PER_SALE_SQL

RECOMMEND_TO_BUYERS_SQL = f"""
WITH suggestions AS ({KEPT_TOGETHER_ITEMS_SQL}),
bought AS (SELECT buyer_id, item_id, bool_or(coalesce(refunded_item_count > 0, false)) AS returned
           FROM product_sales WHERE buyer_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
scores AS (SELECT b.buyer_id, s.recommended_item_id, CAST(sum(s.orders) AS BIGINT) AS score
           FROM bought b JOIN suggestions s USING (item_id) WHERE NOT b.returned GROUP BY ALL)
SELECT buyer_id, CAST(row_number() OVER (PARTITION BY buyer_id ORDER BY score DESC, recommended_item_id) AS INTEGER) AS rank,
       recommended_item_id, score
FROM scores s WHERE NOT EXISTS (
  SELECT 1 FROM bought b WHERE b.buyer_id = s.buyer_id AND b.item_id = s.recommended_item_id)
QUALIFY rank <= 5
"""

SALES_SQL["recommend_to_buyers"] = RECOMMEND_TO_BUYERS_SQL

RETURN_RATE_JUMPS_SQL = """
WITH lines AS (SELECT DISTINCT ON (sale_id) item_id, CAST(sold_at AS DATE) AS day,
                      CAST(coalesce(refunded_item_count > 0, false) AS BIGINT) AS returned
               FROM product_sales WHERE item_id IS NOT NULL),
items AS (SELECT item_id, count(*) AS n, sum(returned) AS r FROM lines GROUP BY ALL),
days AS (SELECT DISTINCT item_id, day FROM lines),
splits AS (
  SELECT d.item_id, d.day, i.n, i.r, count(*) AS lines_after, sum(l.returned) AS returned_after
  FROM days d JOIN items i USING (item_id) JOIN lines l ON l.item_id = d.item_id AND l.day >= d.day GROUP BY ALL)
SELECT item_id, day AS changed_on, CAST(n - lines_after AS BIGINT) AS lines_before,
       CAST(r - returned_after AS BIGINT) AS returned_before, CAST(lines_after AS BIGINT) AS lines_after,
       CAST(returned_after AS BIGINT) AS returned_after,
       CAST(returned_after * n - lines_after * r AS DOUBLE) / n AS excess_returns
FROM splits WHERE returned_after * n > lines_after * r
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY returned_after * n - lines_after * r DESC, day) = 1
"""

SALES_SQL["return_rate_jumps"] = RETURN_RATE_JUMPS_SQL

# Counts first, then amounts, then what the sales of a product share.
RECOVER_INCOMPLETE_SALES_SQL = """
WITH once AS (
  SELECT DISTINCT ON (sale_id) * REPLACE (
    CASE WHEN NOT isnan(total_revenue) THEN total_revenue END AS total_revenue,
    CASE WHEN NOT isnan(price_reductions) THEN price_reductions END AS price_reductions,
    CASE WHEN NOT isnan(refunds) THEN refunds END AS refunds,
    CASE WHEN NOT isnan(final_revenue) THEN final_revenue END AS final_revenue,
    CASE WHEN NOT isnan(sales_tax) THEN sales_tax END AS sales_tax,
    CASE WHEN NOT isnan(overall_revenue) THEN overall_revenue END AS overall_revenue)
  FROM product_sales),
counts AS (
  SELECT * REPLACE (
    coalesce(final_quantity, CASE WHEN purchased_item_count >= abs(refunded_item_count)
                                  THEN purchased_item_count - abs(refunded_item_count) END) AS final_quantity,
    coalesce(purchased_item_count, CASE WHEN final_quantity + abs(refunded_item_count) >= 0
                                        THEN final_quantity + abs(refunded_item_count) END) AS purchased_item_count,
    coalesce(refunded_item_count, CASE WHEN purchased_item_count >= final_quantity
                                       THEN purchased_item_count - final_quantity END) AS refunded_item_count)
  FROM once),
first_total AS (
  SELECT * REPLACE (coalesce(final_revenue, round(total_revenue + price_reductions + refunds, 2)) AS final_revenue) FROM counts),
overall AS (
  SELECT * REPLACE (
    coalesce(overall_revenue, round(final_revenue + sales_tax, 2)) AS overall_revenue,
    coalesce(sales_tax, round(overall_revenue - final_revenue, 2)) AS sales_tax,
    coalesce(final_revenue, round(overall_revenue - sales_tax, 2)) AS final_revenue)
  FROM first_total),
amounts AS (
  SELECT * REPLACE (
    coalesce(total_revenue, round(final_revenue - price_reductions - refunds, 2)) AS total_revenue,
    coalesce(price_reductions, round(final_revenue - total_revenue - refunds, 2)) AS price_reductions,
    coalesce(refunds, round(final_revenue - total_revenue - price_reductions, 2)) AS refunds)
  FROM overall),
code_items AS (
  SELECT item_code, item_id AS found FROM amounts WHERE item_code IS NOT NULL AND item_id IS NOT NULL
  GROUP BY item_code, item_id QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY count(*) DESC, item_id) = 1),
named AS (
  SELECT a.* REPLACE (coalesce(a.item_id, c.found) AS item_id) FROM amounts a LEFT JOIN code_items c ON c.item_code = a.item_code),
""" + ", ".join(
    f"""item_{name} AS (
  SELECT item_id, {name} AS found FROM named WHERE item_id IS NOT NULL AND {name} IS NOT NULL
  GROUP BY item_id, {name} QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, {name}) = 1)"""
    for name in ("item_code", "item_name", "category", "version")
) + """
SELECT n.* REPLACE (coalesce(n.item_code, c.found) AS item_code, coalesce(n.item_name, i.found) AS item_name,
                    coalesce(n.category, g.found) AS category, coalesce(n.version, v.found) AS version)
FROM named n LEFT JOIN item_item_code c ON c.item_id = n.item_id LEFT JOIN item_item_name i ON i.item_id = n.item_id
LEFT JOIN item_category g ON g.item_id = n.item_id LEFT JOIN item_version v ON v.item_id = n.item_id
"""

SALES_SQL["recover_incomplete_sales"] = RECOVER_INCOMPLETE_SALES_SQL
