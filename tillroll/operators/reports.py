"""Reports over the marts and the landed order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY_SUM_TYPE
from tillroll.functions.text import normalize_text
from tillroll.functions.time import start_of_utc_day
from tillroll.operators.joins import salted_join
from tillroll.operators.marts import FCT_ORDERS_COLUMNS, revenue_orders

# Arrival delay buckets (broker time minus event time): label and upper
# bound in seconds, in order.
DELAY_BUCKETS = (
    ("early", 0),
    ("under 1 minute", 60),
    ("1-10 minutes", 600),
    ("10-60 minutes", 3600),
    ("1-24 hours", 86400),
)
DELAY_OVER = "1 day or more"


def orders_with_customers(fct: DataFrame, dim: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Order facts joined to every matching customer row (inner join).

    Orders of ``hot_customers`` (customers with a large share of all orders)
    are spread over several tasks by a salted join; the rows are the same.
    """
    customers = dim.select("customer_id", "email", "state", "created_at")
    return salted_join(fct, customers, "customer_id", hot_customers or []).select(
        *FCT_ORDERS_COLUMNS, "email", "state", "created_at"
    )


def customer_revenue(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue per known customer and state over orders that count as revenue.

    Equal to summing ``order_total`` over ``orders_with_customers`` grouped by
    (customer_id, state), but orders are first summed per customer, so the
    join sees one row per customer.  A customer that places a large share of
    all orders therefore never lands in a single oversized join partition.
    """
    per_customer = (
        revenue_orders(fct)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("revenue"))
    )
    return (
        per_customer.join(dim.select("customer_id", "state"), on="customer_id", how="inner")
        .groupBy("customer_id", "state")
        .agg(F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"))
    )


def top_customers(revenue: DataFrame, n: int = 20) -> DataFrame:
    """The n rows of customer_revenue with the largest revenue.

    Ties break on customer_id, then state with NULL first; a top-k sort keeps
    only n rows per partition before the final merge.
    """
    return revenue.orderBy(
        F.desc_nulls_first("revenue"), F.asc("customer_id"), F.asc_nulls_first("state")
    ).limit(n)


def recent_daily_revenue(daily: DataFrame, n: int = 14) -> DataFrame:
    """The n latest rows of the daily revenue mart; a NULL day counts as latest."""
    return daily.orderBy(F.desc_nulls_first("day")).limit(n)


def event_type_counts(landed: DataFrame) -> DataFrame:
    """Landed events per exact event type, largest first."""
    return (
        landed.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("event_type"))
    )


def event_count(landed: DataFrame) -> DataFrame:
    """The number of landed events (0 for an empty table)."""
    return landed.agg(F.count(F.lit(1)).alias("count"))


def order_total_mismatch(fct: DataFrame) -> DataFrame:
    """Orders whose stated total differs from the sum of their line amounts.

    An order without priced lines (NULL ``items_total``) counts as one whose
    lines add up to nothing.
    """
    items = F.coalesce("items_total", F.lit(0))
    return fct.where(F.col("order_total") != items).select(
        "order_id", "customer_id", "order_total", "items_total",
        (F.col("order_total") - items).cast(MONEY_SUM_TYPE).alias("difference"),
    )


def category_daily_revenue(fct: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Line revenue, units and lines per UTC day and product category.

    Lines count when their order counts as revenue; an order repeated in the
    fact counts once, on the day of its earliest revenue row.  Categories are
    compared stripped and lower-cased; an order listed both cancelled and not
    counts.  Orders are reduced to one row each
    before the join, so the join is many lines to one order.
    """
    orders = revenue_orders(fct).groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))
    lines = stg_order_items.select(
        "order_id", normalize_text(F.col("category"), "lower").alias("category"), "quantity", "line_amount"
    )
    return (
        lines.join(orders, "order_id")
        .groupBy(start_of_utc_day(F.col("order_ts")).alias("day"), "category")
        .agg(
            F.sum("line_amount").cast(MONEY_SUM_TYPE).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def order_lifecycle(landed: DataFrame) -> DataFrame:
    """Per order id: first PLACED, PAID and SHIPPED instants and the hours between.

    Event types are compared exactly; ``hours_to_ship`` runs from the first
    PLACED to the first SHIPPED event and may be negative, since events of
    one order arrive in any order.
    """
    def first(kind: str):
        return F.min(F.when(F.col("event_type") == kind, F.col("event_ts"))).alias(f"{kind.lower()}_at")

    per_order = landed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        first("PLACED"), first("PAID"), first("SHIPPED"), F.count(F.lit(1)).alias("events")
    )
    hours = (F.unix_micros("shipped_at") - F.unix_micros("placed_at")) / F.lit(3_600_000_000.0)
    return per_order.withColumn("hours_to_ship", hours)


def delay_bucket(delay_seconds):
    """The DELAY_BUCKETS label of an arrival delay in seconds."""
    expr = None
    for label, bound in DELAY_BUCKETS:
        cond = delay_seconds < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DELAY_OVER))


def late_event_report(events_with_arrival: DataFrame) -> DataFrame:
    """Landed events per arrival-delay bucket, with the largest delay in each, in bucket order.

    Takes landed events with their ``broker_ts`` (arrival) next to
    ``event_ts``.
    """
    delay = (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    labels = F.array(*[F.lit(label) for label, _ in DELAY_BUCKETS], F.lit(DELAY_OVER))
    return (
        events_with_arrival.select(delay.alias("delay_seconds"))
        .groupBy(delay_bucket(F.col("delay_seconds")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("delay_seconds").alias("max_delay_seconds"))
        .orderBy(F.array_position(labels, F.col("bucket")))
    )


def customer_order_history(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer id: first and latest UTC order day, orders and revenue.

    Counts every fact row of the customer (repeats included); revenue sums
    the orders that count as revenue and is 0.00 when none do.  Partial
    aggregation keeps a customer with many orders to one row per task.
    """
    counts_as_revenue = F.col("status") != F.lit("CANCELLED")  # NULL status: not revenue
    day = start_of_utc_day(F.col("order_ts"))
    return (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(day).alias("first_order_day"),
            F.max(day).alias("latest_order_day"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(
                F.sum(F.when(counts_as_revenue, F.col("order_total"))), F.lit(0).cast(MONEY_SUM_TYPE)
            ).cast(MONEY_SUM_TYPE).alias("revenue"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
