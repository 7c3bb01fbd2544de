"""The star schema: customer dimension, order fact, daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY_SUM_TYPE
from tillroll.functions.time import start_of_utc_day

FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_ts", "status", "order_total", "items_total", "line_count",
)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per staged customer row; nothing is merged or de-duplicated."""
    return stg_customers.select("customer_id", "email", "state", "created_at")


def order_item_totals(stg_order_items: DataFrame) -> DataFrame:
    """Per order id: exact sum of non-NULL line amounts and count of all lines.

    The aggregation runs partially on the map side, so only one row per order
    and partition crosses the shuffle.
    """
    return stg_order_items.groupBy("order_id").agg(
        F.sum("line_amount").cast(MONEY_SUM_TYPE).alias("items_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def fct_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Every staged order with its line total and count (NULL when it has no lines).

    Lines are aggregated to one row per order before the join, so the join
    is one-to-one on the order side and lines of unknown orders drop out.
    """
    totals = order_item_totals(stg_order_items)
    return stg_orders.join(totals, on="order_id", how="left").select(*FCT_ORDERS_COLUMNS)


def revenue_orders(fct: DataFrame) -> DataFrame:
    """Fact rows that count as revenue: status known and not CANCELLED."""
    return fct.where(F.col("status") != F.lit("CANCELLED"))


def fct_revenue_daily(fct: DataFrame) -> DataFrame:
    """Revenue (sum of order totals) and order count per UTC day."""
    return (
        revenue_orders(fct)
        .groupBy(start_of_utc_day(F.col("order_ts")).alias("day"))
        .agg(
            F.sum("order_total").cast(MONEY_SUM_TYPE).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy(F.asc_nulls_last("day"))
    )
