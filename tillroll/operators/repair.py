"""Repairing the order fact so that its data checks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.marts import FCT_ORDERS_COLUMNS

# The life of an order, in order; any other status comes before all of these.
STATUS_ORDER = ("PLACED", "PAID", "SHIPPED", "CANCELLED")


def incomplete_orders(fct: DataFrame) -> DataFrame:
    """Fact rows without an order or customer id, with the not-null check they break."""
    broken = F.when(F.col("order_id").isNull(), "not_null_fct_orders_order_id").when(
        F.col("customer_id").isNull(), "not_null_fct_orders_customer_id"
    )
    return fct.withColumn("check_name", broken).where(F.col("check_name").isNotNull())


def latest_orders(fct: DataFrame) -> DataFrame:
    """One whole row per order id: the one furthest in the life of the order.

    Ties go to the latest order time, then the largest total, customer id and
    status; NULL is lowest.  Rows without an order or customer id are left out.
    The best row is picked per task first, so an order repeated very often
    doesn't fill one task.
    """
    stage = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status")), F.lit(0))
    ranked = ("order_ts", "order_total", "customer_id", "status", "items_total", "line_count")
    return (
        fct.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(stage.alias("stage"), *ranked)).alias("best"))
        .select("order_id", "best.*")
        .select(*FCT_ORDERS_COLUMNS)
    )
