"""Reports over the stored warehouse: what analysts run after a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch import Warehouse
from tillroll.operators import reports
from tillroll.sources.warehouse import current_versions, warehouse_scan
from tillroll.streaming.landing import LandingTarget, landed_events, create_landing_tables


def warehouse_reports(
    spark: SparkSession, warehouse: Warehouse, landing: LandingTarget | None = None
) -> dict[str, DataFrame]:
    """The latest 14 days of revenue, the top 20 customers and, with a landing
    target, landed events per type, all read from the stored tables."""
    names = {t: f"{warehouse.mart}.{t}" for t in ("dim_customers", "fct_orders", "fct_revenue_daily")}
    marts = warehouse_scan(spark, warehouse.root, *names.values())
    if landing is not None and current_versions(spark, warehouse.root, landing.landed):
        create_landing_tables(spark, landing, warehouse.root)
    revenue = reports.customer_revenue(marts[names["fct_orders"]], marts[names["dim_customers"]])
    out = {"top_customers": reports.top_customers(revenue)}
    if names["fct_revenue_daily"] in marts:
        out["recent_daily_revenue"] = reports.recent_daily_revenue(marts[names["fct_revenue_daily"]])
    if landing is not None and spark.catalog.tableExists(landing.landed):
        out["event_type_counts"] = reports.event_type_counts(landed_events(spark, landing))
    return out
