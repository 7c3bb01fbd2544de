"""Generated shop data: invariants and independence from partitioning."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from support import data_dir, normalized
from tillroll.jobs.generate import generate_shop_data
from tillroll.operators import generate
from tillroll.operators.cleaning import clean_orders
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

AS_OF = "2026-01-05T00:00:00Z"


def build(spark, partitions):
    customers = generate.generate_customers(spark, 300, 11, AS_OF, partitions)
    products = generate.generate_products(spark, 50, 11, partitions)
    items = generate.generate_order_items(products, 400, 11, partitions)
    orders = generate.generate_orders(items, customers, 11, AS_OF)
    return customers, products, items, orders


def test_same_rows_whatever_the_partitioning(spark):
    one = [normalized(df.collect()) for df in build(spark, 1)]
    seven = [normalized(df.collect()) for df in build(spark, 7)]
    assert one == seven


def test_generated_invariants(spark):
    customers, products, items, orders = build(spark, 3)
    c, p, i, o = (df.collect() for df in (customers, products, items, orders))
    for rows, key, prefix in ((c, "customer_id", "C_"), (p, "product_id", "P_"), (o, "order_id", "O_")):
        ids = [r[key] for r in rows]
        assert len(set(ids)) == len(ids)
        assert all(x.startswith(prefix) and len(x) == 10 and x[2:].isalnum() and x[2:].upper() == x[2:] for x in ids)
    assert len(o) == 400
    lines_per_order = Counter(r.order_id for r in i)
    assert set(lines_per_order.values()) <= {1, 2, 3, 4, 5}
    catalogue = {r.product_id: r for r in p}
    for line in i:
        product = catalogue[line.product_id]
        assert (line.category, line.unit_price) == (product.category, product.price)
        assert line.quantity in (1, 2, 3)
        assert line.line_amount == round(product.price * line.quantity, 2)
    sums = Counter()
    for line in i:
        sums[line.order_id] += Decimal(str(line.line_amount))
    assert all(Decimal(str(r.order_total)) == sums[r.order_id] for r in o)
    known = {r.customer_id for r in c}
    assert all(r.customer_id in known for r in o)
    assert {r.status for r in o} <= {"PLACED", "PAID", "SHIPPED", "CANCELLED"}
    assert all(5 <= r.price <= 120 for r in p)


def test_order_events_follow_their_orders(spark):
    orders = clean_orders(read_table(spark, data_dir("odd"), "shop_orders"))
    evts = generate.generate_order_events(orders, 7)
    per_row = orders.count()
    cancelled = orders.where(F.col("status") == "CANCELLED").count()
    assert evts.count() == 3 * per_row - 2 * cancelled
    again = generate.generate_order_events(orders, 7)
    assert normalized(evts.collect()) == normalized(again.collect())
    assert evts.where(F.col("event_type") == "CANCELLED").count() == 0


def test_shop_data_files(spark):
    out = f"{run_dir(spark, 'test-shop')}/raw"
    counts = {r.file: r.rows for r in generate_shop_data(spark, out, 50, 20, 100).collect()}
    assert counts["customers.csv"] == 50 and counts["orders.csv"] == 100
    assert counts["order_items.csv"] >= 100
    assert 100 <= counts["order_events.jsonl"] <= 300


def test_number_within_is_dense_and_ordered_even_for_a_hot_group(spark):
    from tillroll.operators.numbering import number_within

    # Made-up rows: one group holds most rows, one is small, one key is NULL.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    got = number_within(df, "g", ["v"], "n").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r.n))
    for pairs in by_group.values():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(len(pairs)))
    assert len(got) == len(rows)
    whole = number_within(df, None, ["g", "v"], "n").collect()
    assert sorted(r.n for r in whole) == list(range(len(rows)))


def test_events_fall_whole_minutes_after_their_order(spark):
    import datetime as dt

    # Made-up orders with unique ids, one cancelled, one without a time.
    orders = spark.createDataFrame(
        [(f"O_{i}", "C_1", dt.datetime(2026, 1, 1, 10, 0, 7, 123456) + dt.timedelta(hours=i), "PAID", 10.0) for i in range(50)]
        + [("O_X", "C_2", dt.datetime(2026, 1, 2), "CANCELLED", 5.0), ("O_N", "C_3", None, None, 1.0)],
        "order_id string, customer_id string, order_ts timestamp, status string, order_total double",
    )
    evts = generate.generate_order_events(orders, 3)
    joined = evts.join(orders.select("order_id", "order_ts", "status"), "order_id").collect()
    per_order = Counter(r.order_id for r in joined)
    assert per_order["O_X"] == 1 and per_order["O_N"] == 3 and per_order["O_0"] == 3
    for r in joined:
        if r.order_ts is None:
            assert r.event_ts is None
            continue
        minutes, rest = divmod((r.event_ts - r.order_ts).total_seconds(), 60)
        assert rest == 0 and 0 <= minutes <= 240
    assert {r.event_type for r in joined if r.order_id == "O_X"} == {"PLACED"}
