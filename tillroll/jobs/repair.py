"""The repair job: an order fact that passes its checks, and the daily revenue built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch import Warehouse
from tillroll.operators.marts import fct_revenue_daily
from tillroll.operators.quality import MART_CHECKS, failure_counts
from tillroll.operators.repair import incomplete_orders, latest_orders
from tillroll.sources.warehouse import ensure_namespace, replace_table


def repair_order_mart(spark: SparkSession, fct: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store a repaired copy of the order fact, its quarantine and its daily revenue.

    The tables are ``fct_orders_repaired``, ``fct_orders_quarantine`` and
    ``fct_revenue_daily_repaired``, beside the marts they are made from.  Daily
    revenue is built only after the three checks of the order fact have passed.
    Returns the repaired rows.
    """
    ensure_namespace(spark, warehouse.mart, warehouse.root)
    replace_table(incomplete_orders(fct), f"{warehouse.mart}.fct_orders_quarantine", warehouse.root)
    repaired = spark.read.parquet(
        replace_table(latest_orders(fct), f"{warehouse.mart}.fct_orders_repaired", warehouse.root)
    )
    checks = [c for c in MART_CHECKS if c.table == "fct_orders"]
    failed = [r["check_name"] for r in failure_counts({"fct_orders": repaired}, checks).collect() if r["failures"]]
    if failed:
        raise RuntimeError(f"the repaired order fact fails {', '.join(failed)}")
    replace_table(fct_revenue_daily(repaired), f"{warehouse.mart}.fct_revenue_daily_repaired", warehouse.root)
    return repaired
