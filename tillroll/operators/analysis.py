"""Analyses across orders: retention, baskets, and orders against their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.time import month_start, utc_month
from tillroll.operators.marts import revenue_orders


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many customers order again in each later month.

    Takes orders with ``customer_id``, ``order_ts`` and ``status``; only those
    that count as revenue take part.  A customer is reduced to the set of months
    with an order, so neither repeated rows nor a very busy customer weigh more.
    ``share`` is the part of the cohort that ordered; months without orders have
    no row.
    """
    per_customer = (
        revenue_orders(orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(utc_month(F.col("order_ts"))).alias("months"))
    )
    counted = (
        per_customer.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # One row per pair of months, so this window stays small.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.select(
        month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "customers",
        (F.col("customers") / size).alias("share"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Per pair of products: the orders that hold both, and how far that exceeds chance.

    ``lift`` is 1 when the products meet as often as independent ones would.  A
    product counts once an order, however many lines name it; lines without an
    order or product id are left out.
    """
    baskets = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    all_orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select("product_a", "product_b", "orders", (F.col("orders") * all_orders / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


def reconcile_orders_with_events(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """Order ids on which the order extract and the event stream disagree.

    ``issue`` is ``no_order`` (only events know the id), ``no_events`` (only the
    extract does) or ``amount`` (both do, but the amounts of its events aren't
    the totals of its orders; events without an amount don't count).  Amounts are
    combined per order id and amount first, so repeats never pile up in one task.
    """
    def side(df: DataFrame, amount: str, is_order: int) -> DataFrame:
        return df.where(F.col("order_id").isNotNull()).select(
            "order_id", F.col(amount).alias("amount"), F.lit(is_order).alias("o"), F.lit(1 - is_order).alias("e")
        )

    by_amount = (
        side(orders, "order_total", 1).unionByName(side(landed, "amount", 0))
        .groupBy("order_id", "amount")
        .agg(F.sum("o").alias("orders"), F.sum("e").alias("events"))
    )
    one_sided = F.col("amount").isNotNull() & ((F.col("orders") == 0) | (F.col("events") == 0))
    per_order = by_amount.groupBy("order_id").agg(
        F.max(F.when(F.col("orders") > 0, F.col("amount"))).alias("order_total"),
        F.max(F.when(F.col("events") > 0, F.col("amount"))).alias("event_amount"),
        F.sum("orders").alias("orders"),
        F.sum("events").alias("events"),
        F.bool_or(one_sided).alias("differs"),
    )
    issue = (
        F.when(F.col("orders") == 0, "no_order")
        .when(F.col("events") == 0, "no_events")
        .when(F.col("event_amount").isNotNull() & F.col("differs"), "amount")
    )
    return per_order.select("order_id", issue.alias("issue"), "order_total", "event_amount", "events").where(
        F.col("issue").isNotNull()
    )
