"""Demand forecasts from the order history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import day_start
from tillroll.operators.marts import revenue_orders

WEEK_MICROS = 7 * 86_400_000_000
HORIZON = 4  # weeks forecast, and weeks held back to choose the weighting
# How much a week counts against the one after it.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def weekly_demand(orders: DataFrame, items: DataFrame, start: dt.date) -> DataFrame:
    """Units per product and week before ``start``; ``weeks_back`` is 0 for the week that ends there.

    An order id counts from its earliest row that counts as revenue.  Lines that
    repeat count each time; lines without a positive quantity don't.
    """
    placed = (
        revenue_orders(orders).where((F.col("order_ts") < day_start(start)) & F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))
    )
    age = F.unix_micros(day_start(start)) - 1 - F.unix_micros("order_ts")
    return (
        items.where(F.col("quantity") > 0).select("order_id", "product_id", "quantity")
        .join(placed, "order_id")
        .groupBy("product_id", F.floor(age / F.lit(WEEK_MICROS)).cast("int").alias("weeks_back"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


def _level(decay: float, weeks: int, skip: int = 0):
    """A product's weighted mean demand over ``weeks`` weeks, passing over the newest ``skip``."""
    weight = F.pow(F.lit(decay), F.col("weeks_back") - skip)
    total = sum(decay**week for week in range(weeks))
    return F.coalesce(F.sum(F.when(F.col("weeks_back") >= skip, F.col("units") * weight)), F.lit(0.0)) / total


def choose_decay(demand: DataFrame, weeks: int) -> float:
    """The weighting that would have forecast the last four weeks best."""
    if weeks <= HORIZON:
        return DECAYS[-1]
    held_back = [F.coalesce(F.sum(F.when(F.col("weeks_back") == w, F.col("units"))), F.lit(0.0)).alias(f"w{w}") for w in range(HORIZON)]
    levels = [_level(d, weeks - HORIZON, HORIZON).alias(f"d{i}") for i, d in enumerate(DECAYS)]
    per_product = demand.groupBy("product_id").agg(*held_back, *levels)
    errors = per_product.agg(
        *[F.sum(sum((F.col(f"d{i}") - F.col(f"w{w}")) ** 2 for w in range(HORIZON))) for i in range(len(DECAYS))]
    ).first()
    return min(zip(errors, DECAYS))[1]


def forecast_demand(products: DataFrame, orders: DataFrame, items: DataFrame, start: dt.date) -> DataFrame:
    """Expected units per product in each of the four weeks from ``start``, a Monday, on.

    The forecast is the product's mean weekly demand, in which newer weeks may weigh more;
    how much more is what would have forecast the last four weeks best.  Weeks without a
    sale count as zero, and a product never sold is expected to stay so.
    """
    if start.weekday():
        raise ValueError(f"start must be a Monday, not {start}")
    demand = weekly_demand(orders, items, start).checkpoint()
    weeks = (demand.agg(F.max("weeks_back")).first()[0] or 0) + 1
    levels = demand.groupBy("product_id").agg(_level(choose_decay(demand, weeks), weeks).alias("units"))
    ahead = F.explode(F.array(*[day_start(start + dt.timedelta(weeks=w)) for w in range(HORIZON)]))
    return (
        products.select("product_id").join(levels, "product_id", "left")
        .select("product_id", ahead.alias("week"), F.coalesce("units", F.lit(0.0)).alias("units"))
    )
