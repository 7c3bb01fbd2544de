"""Reference SQL (DuckDB dialect) stating what the relational queries return.

Each constant is a standalone query over the input tables registered as
views under their own names (``shop_customers``, ``shop_orders``,
``order_items``).  The tests run them in DuckDB and compare the rows with
the Spark queries of ``tillroll.plans``; they are a specification written
independently of the DataFrame code, not a second implementation used at
run time.
"""

from __future__ import annotations

from tillroll.functions.numeric import NUMERAL_PATTERN
from tillroll.functions.text import MISSING_VALUE_WORDS, white_space_class
from tillroll.functions.time import ISO_INSTANT_PATTERN

_WS = white_space_class()
_MISSING = ", ".join("'" + w.replace("'", "''") + "'" for w in MISSING_VALUE_WORDS)


def _missing(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_MISSING}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _instant(x: str) -> str:
    """ISO-8601 text to a UTC TIMESTAMP (microseconds), NULL when invalid."""
    s = _strip(x)

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{ISO_INSTANT_PATTERN}', {i})"

    hh = f"coalesce(nullif({g(4)}, ''), '00')"
    mi = f"coalesce(nullif({g(5)}, ''), '00')"
    ss = f"coalesce(nullif({g(6)}, ''), '00')"
    frac = f"rpad(substr({g(7)}, 1, 6), 6, '0')"
    zone = g(8)
    offset_minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    wall = f"try_cast({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {hh} || ':' || {mi} || ':' || {ss} || '.' || {frac} AS TIMESTAMP)"
    valid = (
        f"regexp_full_match({s}, '{ISO_INSTANT_PATTERN}') "
        f"AND CAST({hh} AS INTEGER) < 24 AND CAST({mi} AS INTEGER) < 60 AND CAST({ss} AS INTEGER) < 60 "
        f"AND ({zone} IN ('', 'Z') OR (CAST(substr({zone}, 2, 2) AS INTEGER) < 24 AND CAST(substr({zone}, 5, 2) AS INTEGER) < 60))"
    )
    return f"(CASE WHEN {valid} THEN {wall} - to_minutes({offset_minutes}) END)"


def _number(x: str) -> str:
    s = _strip(_missing(x))
    v = f"(CASE WHEN regexp_full_match({s}, '{NUMERAL_PATTERN}') THEN try_cast({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _whole(x: str) -> str:
    s = _strip(_missing(x))
    v = f"(CASE WHEN regexp_full_match({s}, '{NUMERAL_PATTERN}') THEN try_cast({s} AS DECIMAL(38,18)) END)"
    return f"(CASE WHEN {v} = floor({v}) THEN try_cast({v} AS BIGINT) END)"


def _money(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(12,2))"


def _ms(x: str) -> str:
    return f"date_trunc('millisecond', {x})"


CLEAN_CUSTOMERS_SQL = f"""
SELECT {_missing('customer_id')} AS customer_id,
       lower({_strip(_missing('email'))}) AS email,
       upper({_strip(_missing('state'))}) AS state,
       {_ms(_instant(_missing('created_at')))} AS created_at
FROM shop_customers
"""

CLEAN_ORDERS_SQL = f"""
SELECT {_missing('order_id')} AS order_id,
       {_missing('customer_id')} AS customer_id,
       {_ms(_instant(_missing('order_ts')))} AS order_ts,
       upper({_strip(_missing('status'))}) AS status,
       coalesce({_number('order_total')}, 0.0) AS order_total
FROM shop_orders
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT {_missing('order_id')} AS order_id,
       {_missing('product_id')} AS product_id,
       {_missing('category')} AS category,
       {_number('unit_price')} AS unit_price,
       {_whole('quantity')} AS quantity,
       {_number('line_amount')} AS line_amount
FROM order_items
"""

NORMALIZE_TEXT_SQL = f"""
SELECT customer_id,
       lower({_strip('email')}) AS email_clean,
       upper({_strip('state')}) AS state_clean,
       lower(trim(email, ' ')) AS email_trim,
       upper(trim(state, ' ')) AS state_trim
FROM shop_customers
"""

COERCE_TIMESTAMP_SQL = f"""
SELECT order_id, order_ts AS order_ts_text, {_instant('order_ts')} AS order_ts
FROM shop_orders
"""

COERCE_NUMERIC_SQL = f"""
SELECT order_id, order_total AS order_total_text,
       {_number('order_total')} AS total_or_null,
       coalesce({_number('order_total')}, 0.0) AS total_or_zero
FROM shop_orders
"""

TRUNCATE_TIMESTAMP_SQL = f"""
SELECT order_id, order_ts, date_trunc('millisecond', order_ts) AS order_ts_ms,
       date_trunc('day', order_ts) AS order_day
FROM ({COERCE_TIMESTAMP_SQL})
"""

SHIFT_TIMESTAMP_SQL = f"""
SELECT order_id, order_ts,
       order_ts - INTERVAL 60 DAY - INTERVAL 1440 MINUTE AS earlier,
       order_ts + INTERVAL 240 MINUTE AS later
FROM ({CLEAN_ORDERS_SQL})
"""

CAST_MONEY_SQL = f"""
SELECT order_id, line_amount, {_money('line_amount')} AS amount_cents
FROM ({CLEAN_ORDER_ITEMS_SQL})
"""

CAST_QUANTITY_SQL = f"""
SELECT order_id, quantity, CAST(quantity AS INTEGER) AS quantity_int
FROM ({CLEAN_ORDER_ITEMS_SQL})
"""

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, lower(trim(email, ' ')) AS email, upper(trim(state, ' ')) AS state, created_at
FROM ({CLEAN_CUSTOMERS_SQL})
"""

STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_ts, upper(trim(status, ' ')) AS status,
       {_money('order_total')} AS order_total
FROM ({CLEAN_ORDERS_SQL})
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_id, product_id, category, {_money('unit_price')} AS unit_price,
       CAST(quantity AS INTEGER) AS quantity, {_money('line_amount')} AS line_amount
FROM ({CLEAN_ORDER_ITEMS_SQL})
"""

DIM_CUSTOMERS_SQL = f"SELECT customer_id, email, state, created_at FROM ({STG_CUSTOMERS_SQL})"

ORDER_ITEM_TOTALS_SQL = f"""
SELECT order_id, CAST(sum(line_amount) AS DECIMAL(22,2)) AS items_total, count(*) AS line_count
FROM ({STG_ORDER_ITEMS_SQL}) GROUP BY order_id
"""

FCT_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_ts, o.status, o.order_total, i.items_total, i.line_count
FROM ({STG_ORDERS_SQL}) o LEFT JOIN ({ORDER_ITEM_TOTALS_SQL}) i ON o.order_id = i.order_id
"""

REVENUE_ORDERS_SQL = f"SELECT * FROM ({FCT_ORDERS_SQL}) WHERE status <> 'CANCELLED'"

ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT f.order_id, f.customer_id, f.order_ts, f.status, f.order_total, f.items_total, f.line_count,
       c.email, c.state, c.created_at
FROM ({FCT_ORDERS_SQL}) f JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
"""

FCT_REVENUE_DAILY_SQL = f"""
SELECT date_trunc('day', order_ts) AS day, CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM ({REVENUE_ORDERS_SQL}) GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, state, CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue
FROM ({ORDERS_WITH_CUSTOMERS_SQL}) WHERE status <> 'CANCELLED' GROUP BY customer_id, state
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_REVENUE_SQL})
ORDER BY revenue DESC NULLS FIRST, customer_id ASC, state ASC NULLS FIRST LIMIT 20
"""

RECENT_DAILY_REVENUE_SQL = f"SELECT * FROM ({FCT_REVENUE_DAILY_SQL}) ORDER BY day DESC NULLS FIRST LIMIT 14"

CHECK_NOT_NULL_SQL = f"""
SELECT 'not_null_dim_customers_customer_id' AS check_name FROM ({DIM_CUSTOMERS_SQL}) WHERE customer_id IS NULL
UNION ALL SELECT 'not_null_fct_orders_order_id' FROM ({FCT_ORDERS_SQL}) WHERE order_id IS NULL
UNION ALL SELECT 'not_null_fct_orders_customer_id' FROM ({FCT_ORDERS_SQL}) WHERE customer_id IS NULL
UNION ALL SELECT 'not_null_fct_revenue_daily_day' FROM ({FCT_REVENUE_DAILY_SQL}) WHERE day IS NULL
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'unique_dim_customers_customer_id' AS check_name, customer_id AS unique_field, count(*) AS n_records
FROM ({DIM_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'unique_fct_orders_order_id', order_id, count(*)
FROM ({FCT_ORDERS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'unique_fct_revenue_daily_day', strftime(day, '%Y-%m-%d %H:%M:%S'), count(*)
FROM ({FCT_REVENUE_DAILY_SQL}) WHERE day IS NOT NULL GROUP BY day HAVING count(*) > 1
"""

_CHECK_NAMES = (
    "not_null_dim_customers_customer_id", "unique_dim_customers_customer_id",
    "not_null_fct_orders_order_id", "unique_fct_orders_order_id",
    "not_null_fct_orders_customer_id", "not_null_fct_revenue_daily_day",
    "unique_fct_revenue_daily_day",
)

CHECK_SUMMARY_SQL = f"""
WITH failing AS (
  SELECT check_name FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT check_name FROM ({CHECK_UNIQUE_SQL})
), names(check_name) AS (VALUES {", ".join(f"('{n}')" for n in _CHECK_NAMES)})
SELECT n.check_name, count(f.check_name) AS failures,
       count(f.check_name) <> 0 AS should_warn, count(f.check_name) <> 0 AS should_error
FROM names n LEFT JOIN failing f ON n.check_name = f.check_name
GROUP BY n.check_name
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
SELECT order_id, customer_id, order_total, items_total, order_total - coalesce(items_total, 0) AS difference
FROM ({FCT_ORDERS_SQL}) WHERE order_total <> coalesce(items_total, 0)
"""

CATEGORY_DAILY_REVENUE_SQL = f"""
WITH orders AS (SELECT order_id, min(order_ts) AS order_ts FROM ({REVENUE_ORDERS_SQL}) GROUP BY order_id)
SELECT date_trunc('day', o.order_ts) AS day, lower({_strip('i.category')}) AS category,
       CAST(sum(i.line_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(i.quantity) AS BIGINT) AS units,
       count(*) AS lines
FROM ({STG_ORDER_ITEMS_SQL}) i JOIN orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT customer_id, min(date_trunc('day', order_ts)) AS first_order_day,
       max(date_trunc('day', order_ts)) AS latest_order_day, count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN status <> 'CANCELLED' THEN order_total END), 0) AS DECIMAL(22,2)) AS revenue
FROM ({FCT_ORDERS_SQL}) WHERE customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY customer_id
"""

STAGED_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS rows FROM shop_customers
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""

# Query name -> reference SQL.

REPAIR_ORDER_MART_SQL = f"""
SELECT order_id, customer_id, order_ts, status, order_total, items_total, line_count
FROM ({FCT_ORDERS_SQL})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY coalesce(list_position(['PLACED', 'PAID', 'SHIPPED', 'CANCELLED'], status), 0) DESC,
        order_ts DESC NULLS LAST, order_total DESC NULLS LAST, customer_id DESC, status DESC NULLS LAST
) = 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_ITEMS_SQL})
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (SELECT product_id, count(*)::DOUBLE AS n FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders,
    orders * (SELECT count(DISTINCT order_id)::DOUBLE FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_ts) AS month FROM ({STG_ORDERS_SQL})
    WHERE status <> 'CANCELLED' AND customer_id IS NOT NULL AND order_ts IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY ALL)
SELECT cohort_month::TIMESTAMP AS cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later,
    count(*) AS customers,
    count(*)::DOUBLE / (SELECT count(*) FROM firsts f WHERE f.cohort_month = firsts.cohort_month) AS share
FROM active JOIN firsts USING (customer_id)
GROUP BY firsts.cohort_month, month
"""


REFERENCE_SQL = {
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "coerce_timestamp": COERCE_TIMESTAMP_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "truncate_timestamp": TRUNCATE_TIMESTAMP_SQL,
    "shift_timestamp": SHIFT_TIMESTAMP_SQL,
    "cast_money": CAST_MONEY_SQL,
    "cast_quantity": CAST_QUANTITY_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "order_item_totals": ORDER_ITEM_TOTALS_SQL,
    "fct_orders": FCT_ORDERS_SQL,
    "revenue_orders": REVENUE_ORDERS_SQL,
    "orders_with_customers": ORDERS_WITH_CUSTOMERS_SQL,
    "fct_revenue_daily": FCT_REVENUE_DAILY_SQL,
    "customer_revenue": CUSTOMER_REVENUE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "recent_daily_revenue": RECENT_DAILY_REVENUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_summary": CHECK_SUMMARY_SQL,
    "order_total_mismatch": ORDER_TOTAL_MISMATCH_SQL,
    "category_daily_revenue": CATEGORY_DAILY_REVENUE_SQL,
    "customer_order_history": CUSTOMER_ORDER_HISTORY_SQL,
    "repair_order_mart": REPAIR_ORDER_MART_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "stage_raw_extracts": STAGED_ROW_COUNTS_SQL,
    "publish_lake_copy": STAGED_ROW_COUNTS_SQL,
    "load_raw_tables": STAGED_ROW_COUNTS_SQL,
}
