"""Synthetic shop data, generated as distributed Spark jobs.

Every random draw is a hash of (seed, field, row keys), so the same inputs
give the same rows whatever the number of partitions, and no clock is read:
instants are offsets back from a given ``as_of``.  Ids are a prefix and
eight base-36 characters derived from the row number through a bijection,
so they look random but never collide.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY_TYPE, line_amount
from tillroll.functions.time import shift_timestamp
from tillroll.operators.numbering import number_within

# Values the generated rows draw from.
STATES = ("IL", "TX", "CA", "NY", "FL", "WA", "MA", "OH")
CATEGORIES = ("coffee", "tea", "snacks", "gear", "books")
# Order statuses with their weights in percent.
STATUS_WEIGHTS = (("PLACED", 40), ("PAID", 35), ("SHIPPED", 20), ("CANCELLED", 5))
EVENT_TYPES = ("PLACED", "PAID", "SHIPPED")
EVENT_SOURCE = "generator"

ID_SPACE = 36**8
# Multiplier of the id bijection n -> (n * A + B) mod 36^8; A is prime and
# shares no factor with 36.
ID_MULTIPLIER = 1_000_003


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A non-negative 64-bit pseudo-random value of (seed, field, keys)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *keys) % F.lit(2**62))


def draw_int(seed: int, field: str, low: int, high: int, *keys: Column) -> Column:
    """A uniform integer in [low, high]."""
    return F.lit(low) + F.pmod(draw(seed, field, *keys), F.lit(high - low + 1))


def pick(values: tuple, seed: int, field: str, *keys: Column) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw_int(seed, field, 1, len(values), *keys).cast("int"))


def make_id(prefix: str, n: Column, seed: int) -> Column:
    """``prefix`` and 8 characters of A-Z0-9, distinct for distinct n < 36^8."""
    offset = int.from_bytes(f"{prefix}{seed}".encode(), "big") % ID_SPACE
    x = F.pmod(n * F.lit(ID_MULTIPLIER) + F.lit(offset), F.lit(ID_SPACE))
    return F.concat(F.lit(prefix), F.lpad(F.upper(F.conv(x.cast("string"), 10, 36)), 8, "0"))


def dense_index(df: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in ``key`` order (``key`` unique), fully distributed."""
    return number_within(df, None, [key], name)


def _at(as_of: str | datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def generate_customers(
    spark: SparkSession, n: int, seed: int, as_of: str | datetime, partitions: int | None = None
) -> DataFrame:
    """Customers with an email, one of eight states and a sign-up in the past year."""
    n_col = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        make_id("C_", n_col, seed).alias("customer_id"),
        F.concat(F.lit("user"), draw_int(seed, "email", 1, 99999, n_col).cast("string"), F.lit("@example.com")).alias("email"),
        pick(STATES, seed, "state", n_col).alias("state"),
        shift_timestamp(_at(as_of), days=-draw_int(seed, "signup", 1, 365, n_col)).alias("created_at"),
    )


def generate_products(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Products in five categories, priced 5 to 120 in whole cents."""
    n_col = F.col("id")
    return spark.range(0, n, numPartitions=partitions).select(
        make_id("P_", n_col, seed).alias("product_id"),
        pick(CATEGORIES, seed, "category", n_col).alias("category"),
        (draw_int(seed, "price", 500, 12000, n_col) / F.lit(100.0)).alias("price"),
    )


def generate_order_items(products: DataFrame, n_orders: int, seed: int, partitions: int | None = None) -> DataFrame:
    """One to five lines for each of ``n_orders`` new orders.

    Each line draws a catalogue product with replacement (so a product may
    repeat within an order) in quantity 1 to 3; the amount is price times
    quantity rounded to the cent.
    """
    spark = products.sparkSession
    catalogue = dense_index(products.select("product_id", "category", "price"), "product_id", "product_idx")
    n_products = catalogue.count()
    if n_products == 0:
        raise ValueError("the product catalogue is empty")
    order_no, line_no = F.col("order_no"), F.col("line_no")
    lines = (
        spark.range(0, n_orders, numPartitions=partitions)
        .select(F.col("id").alias("order_no"))
        .withColumn("line_no", F.explode(F.sequence(F.lit(1), draw_int(seed, "lines", 1, 5, order_no).cast("int"))))
        .withColumn("product_idx", F.pmod(draw(seed, "product", order_no, line_no), F.lit(n_products)))
        .withColumn("quantity", draw_int(seed, "quantity", 1, 3, order_no, line_no).cast("bigint"))
        .withColumn("order_id", make_id("O_", order_no, seed))
    )
    return lines.join(catalogue, "product_idx").select(
        "order_id", "product_id", "category",
        F.col("price").alias("unit_price"), "quantity",
        line_amount(F.col("price"), F.col("quantity")).alias("line_amount"),
    )


def _status(seed: int, key: Column) -> Column:
    u = draw_int(seed, "status", 0, 99, key)
    expr, bound = None, 0
    for status, weight in STATUS_WEIGHTS:
        bound += weight
        expr = F.when(u < bound, F.lit(status)) if expr is None else expr.when(u < bound, F.lit(status))
    return expr


def generate_orders(items: DataFrame, customers: DataFrame, seed: int, as_of: str | datetime) -> DataFrame:
    """One order per order id of ``items``, totalled from its lines.

    The customer is drawn evenly from the distinct ``customer_id`` values;
    the order time is ``as_of`` minus 0-60 days and 0-1,440 minutes; the
    status is weighted 40/35/20/5.  Totals are summed in exact cents.
    """
    people = dense_index(
        customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(), "customer_id", "customer_idx"
    )
    n_customers = people.count()
    if n_customers == 0:
        raise ValueError("no customers to draw from")
    key = F.col("order_id")
    totals = items.groupBy("order_id").agg(
        F.sum(F.col("line_amount").cast(MONEY_TYPE)).cast("double").alias("order_total")
    )
    orders = totals.select(
        "order_id", "order_total",
        F.pmod(draw(seed, "customer", key), F.lit(n_customers)).alias("customer_idx"),
        shift_timestamp(
            _at(as_of), days=-draw_int(seed, "day", 0, 60, key), minutes=-draw_int(seed, "minute", 0, 1440, key)
        ).alias("order_ts"),
        _status(seed, key).alias("status"),
    )
    return orders.join(people, "customer_idx").select(
        "order_id", "customer_id", "order_ts", "status", "order_total"
    )


def generate_order_events(orders: DataFrame, seed: int) -> DataFrame:
    """Lifecycle events per order row: PLACED, PAID, SHIPPED (only PLACED if cancelled).

    Each event falls 0 to 240 whole minutes after the order, drawn per
    event, so SHIPPED may precede PLACED; it carries the whole order total.
    """
    exploded = orders.withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))
    kept = exploded.where(
        F.col("status").isNull() | (F.col("status") != "CANCELLED") | (F.col("event_type") == "PLACED")
    )
    delay = draw_int(
        seed, "event", 0, 240, F.col("order_id"), F.col("customer_id"), F.unix_micros("order_ts"), F.col("event_type")
    )
    return kept.select(
        shift_timestamp(F.col("order_ts"), minutes=delay).alias("event_ts"),
        "order_id", "customer_id", "event_type",
        F.col("order_total").alias("amount"),
        F.lit(EVENT_SOURCE).alias("source"),
    )
