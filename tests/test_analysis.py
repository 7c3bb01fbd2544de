"""Reports across orders, the audit, and the jobs that publish and compact events."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tillroll.jobs.publish import publish_event_file
from tillroll.operators import analysis, repair
from tillroll.plans.events import LOG, _landable, live_hourly_revenue
from tillroll.session import run_dir
from tillroll.streaming.subscribe import subscribe_events

FACT = "order_id string, customer_id string, order_ts timestamp, status string, order_total decimal(12,2), items_total decimal(22,2), line_count bigint"


def test_repair_keeps_the_furthest_row_and_sets_incomplete_rows_aside(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [
        ("O_1", "C_1", day, "PAID", Decimal(5), None, None), ("O_1", "C_1", None, "SHIPPED", Decimal(1), None, None),
        ("O_1", "C_1", day, "returned", Decimal(9), None, None), ("O_2", "C_1", day, None, Decimal(1), None, None),
        ("O_2", "C_2", day, None, Decimal(1), None, None), (None, None, day, "PAID", None, None, None),
        ("O_3", None, day, "PAID", None, None, None),
    ]
    fct = spark.createDataFrame(rows, FACT)
    latest = repair.latest_orders(fct)
    assert {(r.order_id, r.customer_id, r.status) for r in latest.collect()} == {("O_1", "C_1", "SHIPPED"), ("O_2", "C_2", None)}
    assert Counter(repair.latest_orders(latest).collect()) == Counter(latest.collect())
    assert sorted(r.check_name for r in repair.incomplete_orders(fct).collect()) == [
        "not_null_fct_orders_customer_id", "not_null_fct_orders_order_id",
    ]
    assert repair.latest_orders(fct.limit(0)).collect() == []


def test_reconciliation_names_each_kind_of_disagreement(spark):
    orders = spark.createDataFrame(
        [("same", 1), ("same", 1), ("quiet", 2), ("other", 3), ("part", 1), ("part", 2), ("blank", 4), (None, 1)],
        "order_id string, order_total int",
    ).withColumn("order_total", F.col("order_total").cast("decimal(12,2)"))
    landed = spark.createDataFrame(
        [("same", 1), ("same", 1), ("same", None), ("other", 4), ("part", 1), ("blank", None), ("lost", None), ("lost", 7)],
        "order_id string, amount int",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    found = {r[0]: tuple(r[1:]) for r in analysis.reconcile_orders_with_events(orders, landed).collect()}
    assert found == {
        "quiet": ("no_events", 2, None, 0), "other": ("amount", 3, 4, 1), "part": ("amount", 2, 1, 1),
        "lost": ("no_order", None, 7, 2),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_revenue_counts_each_payment_once(spark, folder):
    paid = {
        tuple(r) for r in _landable(spark, data_dir(folder))
        .select("event_ts", "order_id", "event_type", "amount", "customer_id", "source").collect()
        if r.event_type.strip().upper() == "PAID"
    }
    hours, revenue = Counter(), {}
    for ts, _, _, amount, *_ in paid:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        hours[hour] += 1
        if amount is not None:
            revenue[hour] = revenue.get(hour, 0) + amount
    got = {r.hour: (r.payments, r.revenue) for r in live_hourly_revenue(spark, data_dir(folder)).collect()}
    assert got == {h: (n, revenue.get(h)) for h, n in hours.items()}


@pytest.mark.parametrize("line", ['{"order_id": "O_1"', '{"order_id": null}', "[]", '{"n": 1}'])
def test_publishing_stops_at_a_bad_line(spark, line):
    path = run_dir(spark, "bad_event_file")
    spark.createDataFrame([(line,)], "value string").write.text(f"{path}/events.jsonl")
    with pytest.raises(Exception, match="not an event with an order id"):
        publish_event_file(spark, f"{path}/events.jsonl", f"{path}/topic")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish_event_file(spark, f"{path}/missing.jsonl", f"{path}/topic")
