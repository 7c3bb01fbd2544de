"""Follow-up on customers, shipments, revenue and demand, each against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tillroll.functions.pseudonym import pseudonym
from tillroll.jobs.close import close_revenue
from tillroll.operators.accounts import link_accounts
from tillroll.operators.cleaning import clean_customers, clean_order_items, clean_orders
from tillroll.operators.forecast import forecast_demand, weekly_demand
from tillroll.operators.staging import stg_orders
from tillroll.plans import events as plans
from tillroll.plans import flow, marts
from tillroll.schemas import TOPIC
from tillroll.session import run_dir
from tillroll.sources.tables import read_extracts, read_table
from tillroll.streaming.shipments import overdue_shipments, watch_shipments
from tillroll.streaming.subscribe import subscribe_events

NOON = dt.datetime(2026, 1, 1, 12)
JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", type(None): "null", tuple: "object"}


def topic(spark, messages):
    """Messages (made up for the test) of (minutes after noon, value) in one partition."""
    rows = [
        (0, i, NOON + dt.timedelta(minutes=m), None, v if v is None else (v if isinstance(v, str) else json.dumps(v)).encode())
        for i, (m, v) in enumerate(messages)
    ]
    return spark.createDataFrame(rows, TOPIC)


def event(order_id, kind, amount=5, ts="2026-01-01T12:00:00+00:00"):
    return {"event_ts": ts, "order_id": order_id, "event_type": kind, "amount": amount, "customer_id": None, "source": "t"}


def overdue_by_hand(spark, tables_dir, minutes):
    first = defaultdict(dict)
    for r in plans._landable(spark, tables_dir, keep=("broker_ts",)).collect():
        kind = r.event_type.strip().upper()
        first[r.order_id][kind] = min(r.broker_ts, first[r.order_id].get(kind, r.broker_ts))
    now = read_table(spark, tables_dir, plans.LOG).agg(F.max("broker_ts")).first()[0]
    found = set()
    for order_id, at in first.items():
        due = at["PAID"] + dt.timedelta(minutes=minutes) if "PAID" in at else now
        if due < now and at.get("SHIPPED", now + dt.timedelta(1)) > due:
            found.add((order_id, at["PAID"], due, at.get("SHIPPED")))
    return found


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_overdue_shipments_of_a_whole_log(spark, size):
    found = plans.alert_overdue_shipments(spark, data_dir(size)).collect()
    assert Counter(tuple(r) for r in found) == Counter(overdue_by_hand(spark, data_dir(size), 240))


def test_alerts_close_and_survive_a_restart(spark):
    work = run_dir(spark, "test-shipments")
    arrivals, checkpoint, limit = f"{work}/arrivals", f"{work}/checkpoint", dt.timedelta(minutes=10)

    paid = [(0, event("late", "paid")), (0, event("quick", "PAID")), (5, event("quick", " SHIPPED ")), (10, "junk")]
    topic(spark, paid).write.parquet(f"{work}/topic")

    def follow():
        watch_shipments(subscribe_events(spark, f"{work}/topic", "earliest", checkpoint), arrivals, checkpoint).awaitTermination()
        return {r.order_id: r.shipped_at for r in overdue_shipments(spark, arrivals, limit).collect()}

    assert follow() == {}  # due now, but nothing has arrived since
    topic(spark, [(11, "junk")]).write.mode("append").parquet(f"{work}/topic")
    assert follow() == {"late": None}
    topic(spark, [(30, event("late", "SHIPPED"))]).write.mode("append").parquet(f"{work}/topic")
    assert follow() == {"late": NOON + dt.timedelta(minutes=30)} == follow()
    topic(spark, [(9, event("late", "SHIPPED"))]).write.mode("append").parquet(f"{work}/topic")
    assert follow() == {}  # a partition that was read late shows it was in time
    with pytest.raises(ValueError):
        overdue_shipments(spark, arrivals, dt.timedelta(0))


def test_closing_day_by_day_equals_catching_up(spark):
    day = 24 * 60
    log = topic(spark, [
        (0, event("O_1", "PAID")), (0, event("O_1", "PAID")), (1, event("O_2", "PAID", None, "2025-12-30T01:00:00Z")),
        (day, event("O_1", "PAID")), (day, event("O_3", "paid ", 7)), (day, event("O_2", "SHIPPED")),
        (3 * day, event("O_4", "PAID", 1, "2025-12-30T02:00:00Z")), (3 * day, event("O_2", "PAID", None, "2025-12-30T01:00:00Z")),
    ])
    first, root = NOON.date(), run_dir(spark, "test-close")
    assert close_revenue(spark, log.limit(0), root).collect() == []
    for n in range(4):
        for _ in range(2):  # repeating a close changes nothing
            stepwise = close_revenue(spark, log, root, through=first + dt.timedelta(days=n)).collect()
    midnight, old = dt.datetime(2026, 1, 1), dt.datetime(2025, 12, 30)
    assert Counter(tuple(r) for r in stepwise) == Counter([
        (midnight, midnight, 1, None, Decimal(5)), (midnight, old, 1, None, None),
        (dt.datetime(2026, 1, 2), midnight, 1, Decimal(5), Decimal(12)), (dt.datetime(2026, 1, 4), old, 1, None, Decimal(1)),
    ])
    assert Counter(close_revenue(spark, log, run_dir(spark, "test-close")).collect()) == Counter(stepwise)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_closed_days_hold_the_revenue_of_their_hours(spark, size):
    rows = plans.nightly_revenue_close(spark, data_dir(size)).collect()
    closed, payments = {}, Counter()
    for r in sorted(rows, key=lambda r: r.run_day):
        assert r.revenue_before == closed.get(r.event_day)
        closed[r.event_day] = r.revenue_after
        payments[r.event_day] += r.payments
    hours = defaultdict(list)
    for r in plans.live_hourly_revenue(spark, data_dir(size)).collect():
        hours[r.hour.replace(hour=0)].append(r)
    assert closed == {d: sum(r.revenue or 0 for r in h) if any(r.revenue is not None for r in h) else None for d, h in hours.items()}
    assert payments == {d: sum(r.payments for r in h) for d, h in hours.items()}


def accounts_by_hand(rows):
    parent = {r.customer_id: r.customer_id for r in rows if r.customer_id is not None}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    owner = {}
    for r in rows:
        if r.customer_id is not None and "@" in (r.email or ""):
            a, b = sorted((root(r.customer_id), root(owner.setdefault(r.email, r.customer_id))))
            parent[b] = a
    sizes = Counter(root(c) for c in parent)
    return Counter((c, root(c), sizes[root(c)]) for c in parent)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_linked_accounts_of_a_whole_extract(spark, size):
    cleaned = clean_customers(read_extracts(spark, data_dir(size), ("customers",))["customers"]).collect()
    found = marts.link_customer_accounts(spark, data_dir(size)).collect()
    assert Counter(tuple(r) for r in found) == accounts_by_hand(cleaned)


def test_accounts_link_through_others(spark):
    rows = [("b", "x@a"), ("c", "x@a"), ("c", "y@a"), ("a", "y@a"), ("d", "-"), ("e", "-"), ("f", None), (None, "x@a"), ("", "z@a"), ("b", "x@a")]
    customers = spark.createDataFrame(rows, "customer_id string, email string")
    assert Counter(tuple(r) for r in link_accounts(customers).collect()) == accounts_by_hand(customers.collect())
    assert link_accounts(customers.limit(0)).collect() == []


def test_forecast_beats_repeating_last_week_and_ignores_later_orders(spark):
    tables, start = data_dir("sf0.01"), dt.date(2026, 6, 1)
    raw = read_extracts(spark, tables, ("orders", "order_items"))
    orders, items = stg_orders(clean_orders(raw["orders"])), clean_order_items(raw["order_items"])
    products = read_table(spark, tables, "products")
    forecast = forecast_demand(products, orders, items, start).collect()
    assert len(forecast) == 4 * products.count() and all(0 <= r.units < float("inf") for r in forecast)
    later = {(r.product_id, r.weeks_back): r.units for r in weekly_demand(orders, items, start + dt.timedelta(weeks=4)).collect()}
    ours = naive = 0.0
    for r in forecast:
        back = 3 - (r.week.date() - start).days // 7
        actual = later.get((r.product_id, back), 0.0)
        ours += (r.units - actual) ** 2
        naive += (later.get((r.product_id, 4), 0.0) - actual) ** 2
    assert 0 < ours < naive
    before = orders.where(F.col("order_ts") < F.lit("2026-06-01").cast("timestamp"))
    again = forecast_demand(products, before, items, start).collect()
    assert {r[:2]: r.units for r in again} == pytest.approx({r[:2]: r.units for r in forecast})
    assert {r.units for r in forecast_demand(products, orders.limit(0), items, start).collect()} == {0.0}
    with pytest.raises(ValueError):
        forecast_demand(products, orders, items, dt.date(2026, 6, 2))


def test_pseudonyms_are_keyed_hashes(spark):
    values = [("C_1",), (" c_1",), ("",), (None,), ("é" * 200,)]
    for secret in ("", "short", "long" * 40):
        rows = spark.createDataFrame(values, "v string").select("v", pseudonym(F.col("v"), secret, "email").alias("p")).collect()
        for r in rows:
            assert r.p == (None if r.v is None else hmac.new(secret.encode(), f"email:{r.v}".encode(), hashlib.sha256).hexdigest())


def test_pseudonymised_copies_join_like_the_originals(spark):
    tables = data_dir("odd")
    copied = flow.pseudonymise_shop_data(spark, tables, "made up")
    original = clean_orders(read_extracts(spark, tables, ("orders",))["orders"])
    rest = ("order_id", "order_ts", "status", "order_total")
    assert Counter(copied.select(*rest).collect()) == Counter(original.select(*rest).collect())
    again = original.withColumn("customer_id", pseudonym(F.col("customer_id"), "made up", "customer_id"))
    assert Counter(copied.collect()) == Counter(again.collect())
    folder = copied.inputFiles()[0].rsplit("/", 2)[0]
    customers, events = (spark.read.parquet(f"{folder}/{name}") for name in ("customers", "events"))
    ids = {r.customer_id for r in clean_customers(read_extracts(spark, tables, ("customers",))["customers"]).collect()} - {None}
    hidden = {r.customer_id for df in (customers, events, copied) for r in df.select("customer_id").collect()} - {None}
    assert hidden and all(len(h) == 64 for h in hidden) and not hidden & ids
    assert customers.join(copied, "customer_id").count() == clean_customers(
        read_extracts(spark, tables, ("customers",))["customers"]
    ).join(original, "customer_id").count()
