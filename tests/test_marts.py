"""Marts, reports and checks over small hand-made extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import marts, quality, reports, staging
from tillroll.operators.cleaning import clean_customers, clean_order_items, clean_orders
from tillroll.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_ORDER_ITEM_COLUMNS

# Made-up extract rows covering rounding, time zones, bad values and an
# unknown customer; "C_9" places an order but is not a customer.
CUSTOMERS = [
    ("C_1", " Ann@Example.COM ", " il", "2025-03-01T10:00:00.123999+00:00"),
    ("C_2", "bob@example.com", "tx ", "not-a-date"),
    ("C_3", "", "NA", "2025-03-01T23:30:00.000001-02:00"),
]
ORDERS = [
    ("O_1", "C_1", "2026-01-01T10:00:00.000000+00:00", " paid ", "30.00"),
    ("O_2", "C_1", "2026-01-01T23:30:00.000000-02:00", "SHIPPED", "1.005"),
    ("O_3", "C_2", "2026-01-02T09:00:00.000000+00:00", "cancelled", "99.00"),
    ("O_4", "C_2", "2026-01-02T11:00:00.000000+00:00", "PLACED", "abc"),
    ("O_5", "C_3", "2026-01-02T12:00:00.000000+00:00", "", "50.00"),
    ("O_6", "C_9", "2026-01-03T08:00:00.000000+00:00", "PAID", "7.50"),
]
ITEMS = [
    ("O_1", "P_1", "tea", "10.00", "1", "10.00"),
    ("O_1", "P_1", "tea", "10.00", "2", "20.00"),
    ("O_2", "P_2", "gear", "x", "1", "x"),
    ("O_3", "P_3", "books", "33.00", "3", "99.00"),
    ("O_8", "P_1", "tea", "10.00", "1", "10.00"),
]


def frame(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def build(spark, orders=ORDERS):
    stg_c = staging.stg_customers(clean_customers(frame(spark, CUSTOMERS, RAW_CUSTOMER_COLUMNS)))
    stg_o = staging.stg_orders(clean_orders(frame(spark, orders, RAW_ORDER_COLUMNS)))
    stg_i = staging.stg_order_items(clean_order_items(frame(spark, ITEMS, RAW_ORDER_ITEM_COLUMNS)))
    fct = marts.fct_orders(stg_o, stg_i)
    return {
        "dim_customers": marts.dim_customers(stg_c),
        "fct_orders": fct,
        "fct_revenue_daily": marts.fct_revenue_daily(fct),
    }


def d(text):
    return None if text is None else Decimal(text)


def test_dim_customers(spark):
    rows = {r.customer_id: r for r in build(spark)["dim_customers"].collect()}
    assert (rows["C_1"].email, rows["C_1"].state) == ("ann@example.com", "IL")
    assert rows["C_1"].created_at == dt.datetime(2025, 3, 1, 10, 0, 0, 123000)
    assert (rows["C_2"].email, rows["C_2"].state, rows["C_2"].created_at) == ("bob@example.com", "TX", None)
    assert (rows["C_3"].email, rows["C_3"].state) == (None, None)
    assert rows["C_3"].created_at == dt.datetime(2025, 3, 2, 1, 30)


def test_fct_orders(spark):
    got = {
        r.order_id: (r.status, r.order_total, r.items_total, r.line_count)
        for r in build(spark)["fct_orders"].collect()
    }
    assert got == {
        "O_1": ("PAID", d("30.00"), d("30.00"), 2),
        "O_2": ("SHIPPED", d("1.01"), None, 1),
        "O_3": ("CANCELLED", d("99.00"), d("99.00"), 1),
        "O_4": ("PLACED", d("0.00"), None, None),
        "O_5": (None, d("50.00"), None, None),
        "O_6": ("PAID", d("7.50"), None, None),
    }


def test_daily_revenue_and_reports(spark):
    m = build(spark)
    daily = [tuple(r) for r in m["fct_revenue_daily"].collect()]
    assert daily == [
        (dt.datetime(2026, 1, 1), d("30.00"), 1),
        (dt.datetime(2026, 1, 2), d("1.01"), 2),
        (dt.datetime(2026, 1, 3), d("7.50"), 1),
    ]
    top = [tuple(r) for r in reports.top_customers(reports.customer_revenue(m["fct_orders"], m["dim_customers"])).collect()]
    assert top == [("C_1", "IL", d("31.01")), ("C_2", "TX", d("0.00"))]
    recent = [r.day for r in reports.recent_daily_revenue(m["fct_revenue_daily"], 2).collect()]
    assert recent == [dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 2)]
    joined = reports.orders_with_customers(m["fct_orders"], m["dim_customers"])
    assert sorted(r.order_id for r in joined.collect()) == ["O_1", "O_2", "O_3", "O_4", "O_5"]


def test_all_checks_pass_on_clean_marts(spark):
    summary = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in quality.check_summary(build(spark)).collect()}
    assert len(summary) == 7
    assert set(summary.values()) == {(0, False, False)}


def test_a_repeated_order_is_one_uniqueness_failure(spark):
    m = build(spark, ORDERS + [ORDERS[0], ORDERS[0]])
    unique = [tuple(r) for r in quality.all_unique_rows(m).collect()]
    assert unique == [("unique_fct_orders_order_id", "O_1", 3)]
    summary = {r.check_name: r.failures for r in quality.check_summary(m).collect()}
    assert summary["unique_fct_orders_order_id"] == 1


def test_a_spoiled_timestamp_is_one_null_day(spark):
    spoiled = [(ORDERS[0][0], ORDERS[0][1], "soon", ORDERS[0][3], ORDERS[0][4]), *ORDERS[1:]]
    m = build(spark, spoiled)
    assert [r.check_name for r in quality.all_not_null_rows(m).collect()] == ["not_null_fct_revenue_daily_day"]
    daily = m["fct_revenue_daily"].collect()
    assert daily[-1].day is None and daily[-1].revenue == d("30.00")
    recent = reports.recent_daily_revenue(m["fct_revenue_daily"]).collect()
    assert recent[0].day is None


def test_unique_day_rendered_as_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 0, 0),)] * 2, "day timestamp")
    rows = quality.check_unique(df, "day", "unique_fct_revenue_daily_day").collect()
    assert [tuple(r) for r in rows] == [("unique_fct_revenue_daily_day", "2026-01-02 00:00:00", 2)]


def test_normalization_laws_on_odd_customers(spark):
    from pyspark.sql import functions as F

    from support import data_dir
    from tillroll.functions import normalize_text
    from tillroll.plans.cleaning import normalize_text as normalize_query

    out = normalize_query(spark, data_dir("odd")).cache()
    twice = out.select(
        (normalize_text(F.col("email_clean"), "lower") == F.col("email_clean")).alias("clean_idempotent"),
        (normalize_text(F.col("email_trim"), "lower", "stage") == F.col("email_trim")).alias("trim_idempotent"),
        (normalize_text(F.col("email_trim"), "lower") == F.col("email_clean")).alias("trim_then_clean"),
    )
    assert twice.where(~F.col("clean_idempotent") | ~F.col("trim_idempotent") | ~F.col("trim_then_clean")).count() == 0
    assert out.count() == spark.read.parquet(f"{data_dir('odd')}/shop_customers.parquet").count()


def test_daily_revenue_sums_to_revenue_orders(spark):
    from pyspark.sql import functions as F

    from support import data_dir
    from tillroll.plans.marts import lazy_marts

    m = lazy_marts(spark, data_dir("odd"))
    daily = m["fct_revenue_daily"].agg(F.sum("revenue"), F.sum("orders")).first()
    orders = marts.revenue_orders(m["fct_orders"]).agg(F.sum("order_total"), F.count(F.lit(1))).first()
    assert tuple(daily) == tuple(orders)
    cleaned = clean_orders(spark.read.parquet(f"{data_dir('odd')}/shop_orders.parquet"))
    assert m["fct_orders"].count() == cleaned.count()


def test_salted_join_equals_plain_join(spark):
    from support import data_dir, normalized
    from tillroll.operators.joins import find_hot_keys, salted_join
    from tillroll.plans.marts import lazy_marts

    m = lazy_marts(spark, data_dir("odd"))
    fct, dim = m["fct_orders"].cache(), m["dim_customers"].cache()
    hot = find_hot_keys(fct, "customer_id", share=0.01)
    assert 1 <= len(hot) <= 100
    plain = reports.orders_with_customers(fct, dim)
    salted = reports.orders_with_customers(fct, dim, hot)
    assert normalized(salted.collect()) == normalized(plain.collect())
    # Made-up rows: a hot key with a repeated dimension row, a NULL key and a cold key.
    big = spark.createDataFrame([("A", i) for i in range(50)] + [(None, 1), ("B", 2)], "k string, v int")
    small = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "z"), (None, "n")], "k string, w string")
    for how in ("inner", "left"):
        got = normalized(salted_join(big, small, "k", ["A"], salts=4, how=how).collect())
        assert got == normalized(big.join(small, "k", how).collect())


def test_salted_join_edges(spark):
    from support import normalized
    from tillroll.operators.joins import find_hot_keys, salted_join

    # Made-up rows: "Z" is hot but has no partner row.
    big = spark.createDataFrame([("Z", i) for i in range(40)] + [("A", 1)], "k string, v int")
    small = spark.createDataFrame([("A", "x")], "k string, w string")
    for how in ("inner", "left"):
        got = normalized(salted_join(big, small, "k", ["Z", "A"], salts=8, how=how).collect())
        assert got == normalized(big.join(small, "k", how).collect())
    assert find_hot_keys(spark.createDataFrame([], "k string"), "k") == []


def test_every_hot_key_is_found(spark):
    from tillroll.operators.joins import find_hot_keys

    # Shares of 1/3, 1/50 and 1/200 among keys that appear once each, in a large table and in a small one.
    for rows in (300_000, 600):
        keys = spark.range(0, rows, 1, 7).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 50 = 1 THEN 'fiftieth' WHEN id % 200 = 2 THEN 'rare' ELSE 'once ' || id END AS k"
        )
        with_nulls = keys.union(spark.range(rows).selectExpr("CAST(NULL AS STRING)"))
        counts = {r["k"]: r["count"] for r in keys.groupBy("k").count().where("count > 1").collect()}
        assert set(find_hot_keys(with_nulls, "k")) == {k for k, n in counts.items() if n >= 0.01 * rows} == {"third", "fiftieth"}
    assert find_hot_keys(spark.createDataFrame([(None,)], "k string"), "k") == []
