"""Queries over the star schema: staging models, marts, reports, checks.

Staging models are views over raw tables freshly loaded through the lake.
Marts are written to the ``mart`` namespace from the staging models composed
over the extracts, and the checks read those stored marts.  Reports compose
the same operators lazily, so Catalyst plans each report from the input
scans to the result in one piece.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.batch import Warehouse, create_staging_views, load_raw_tables, stage_raw_extracts
from tillroll.jobs import repair
from tillroll.operators import analysis, marts, quality, reports, staging
from tillroll.operators.accounts import link_accounts
from tillroll.operators.audit import audit_extracts
from tillroll.operators.forecast import forecast_demand
from tillroll.operators.joins import find_hot_keys
from tillroll.operators.cleaning import clean_customers, clean_order_items, clean_orders
from tillroll.session import run_dir, warehouse_dir
from tillroll.sources.parquet import write_parquet
from tillroll.sources.tables import read_extracts, read_table
from tillroll.sources.warehouse import ensure_namespace, replace_table, replace_tables

MART_NAMES = ("dim_customers", "fct_orders", "fct_revenue_daily")


def staged_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three staging models composed lazily over the given extracts."""
    extracts = read_extracts(spark, tables_dir)
    return {
        "stg_customers": staging.stg_customers(clean_customers(extracts["customers"])),
        "stg_orders": staging.stg_orders(clean_orders(extracts["orders"])),
        "stg_order_items": staging.stg_order_items(clean_order_items(extracts["order_items"])),
    }


def lazy_marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """dim_customers, fct_orders and fct_revenue_daily as lazy DataFrames."""
    stg = staged_models(spark, tables_dir)
    fct = marts.fct_orders(stg["stg_orders"], stg["stg_order_items"])
    return {
        "dim_customers": marts.dim_customers(stg["stg_customers"]),
        "fct_orders": fct,
        "fct_revenue_daily": marts.fct_revenue_daily(fct),
    }


def _staging_view(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    """Stage and load the one raw table that a staging view reads, and read the view."""
    name = model.removeprefix("stg_")
    lake = f"{run_dir(spark, 'lake')}/stage_parquet"
    warehouse = Warehouse(warehouse_dir(spark))
    stage_raw_extracts(spark, read_extracts(spark, tables_dir, (name,)), lake)
    load_raw_tables(spark, lake, warehouse, (name,))
    create_staging_views(spark, warehouse, (model,))
    return spark.table(f"{warehouse.raw}.{model}")


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view raw.stg_customers over freshly loaded raw data."""
    return _staging_view(spark, tables_dir, "stg_customers")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view raw.stg_orders over freshly loaded raw data."""
    return _staging_view(spark, tables_dir, "stg_orders")


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view raw.stg_order_items over freshly loaded raw data."""
    return _staging_view(spark, tables_dir, "stg_order_items")


def private_marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All marts for one reader, the order fact stored once in a folder of this run.

    The shared marts stay as they are, so checking them never publishes them.
    """
    built, path = lazy_marts(spark, tables_dir), f"{run_dir(spark, 'checked_marts')}/fct_orders"
    write_parquet(built["fct_orders"], path)
    fct = spark.read.parquet(path)
    return built | {"fct_orders": fct, "fct_revenue_daily": marts.fct_revenue_daily(fct)}


def stored_marts(spark: SparkSession, tables_dir: str, names=MART_NAMES) -> dict[str, DataFrame]:
    """Write the requested marts to the ``mart`` namespace and read them back.

    The marts are built from the staging models composed over the extracts
    (the same rows the lake and raw tables would carry); the daily mart is
    aggregated from the stored order fact, regardless of the data checks.
    dim_customers and fct_orders are written concurrently.  Each returned
    DataFrame reads one immutable stored version.
    """
    warehouse = Warehouse(warehouse_dir(spark))
    ensure_namespace(spark, warehouse.mart, warehouse.root)
    stg = staged_models(spark, tables_dir)
    wanted = set(names) | ({"fct_orders"} if "fct_revenue_daily" in names else set())
    builders = {
        "dim_customers": lambda: marts.dim_customers(stg["stg_customers"]),
        "fct_orders": lambda: marts.fct_orders(stg["stg_orders"], stg["stg_order_items"]),
    }
    prefix = f"{warehouse.mart}."
    locations = replace_tables({prefix + name: build() for name, build in builders.items() if name in wanted}, warehouse.root)
    built = {name.removeprefix(prefix): spark.read.parquet(location) for name, location in locations.items()}
    if "fct_revenue_daily" in wanted:
        daily = marts.fct_revenue_daily(built["fct_orders"])
        location = replace_table(daily, f"{warehouse.mart}.fct_revenue_daily", warehouse.root)
        built["fct_revenue_daily"] = spark.read.parquet(location)
    return {name: built[name] for name in names}


def _stored_mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    needs = ("fct_orders", "fct_revenue_daily") if name == "fct_revenue_daily" else (name,)
    return stored_marts(spark, tables_dir, needs)[name]


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mart.dim_customers, rebuilt from the given extracts."""
    return _stored_mart(spark, tables_dir, "dim_customers")


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mart.fct_orders, rebuilt from the given extracts."""
    return _stored_mart(spark, tables_dir, "fct_orders")


def fct_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mart.fct_revenue_daily, rebuilt from the given extracts, by day."""
    return _stored_mart(spark, tables_dir, "fct_revenue_daily").orderBy(F.asc_nulls_last("day"))


def order_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals and counts per order id of the staged lines."""
    return marts.order_item_totals(staged_models(spark, tables_dir)["stg_order_items"])


def revenue_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts that count as revenue."""
    return marts.revenue_orders(lazy_marts(spark, tables_dir)["fct_orders"])


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts of known customers with the customer's attributes.

    Customers holding at least 1% of the orders are found in one pass over the
    orders' customer ids, and their orders are salted across tasks.
    """
    m = lazy_marts(spark, tables_dir)
    hot = find_hot_keys(staged_models(spark, tables_dir)["stg_orders"], "customer_id")
    return reports.orders_with_customers(m["fct_orders"], m["dim_customers"], hot)


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per known customer and state."""
    m = lazy_marts(spark, tables_dir)
    return reports.customer_revenue(m["fct_orders"], m["dim_customers"])


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the most revenue."""
    return reports.top_customers(customer_revenue(spark, tables_dir))


def recent_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen latest days of revenue."""
    return reports.recent_daily_revenue(lazy_marts(spark, tables_dir)["fct_revenue_daily"])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the four not-null checks on the marts."""
    return quality.all_not_null_rows(private_marts(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values failing the three uniqueness checks on the marts."""
    return quality.all_unique_rows(private_marts(spark, tables_dir))


def check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per mart check."""
    return quality.check_summary(private_marts(spark, tables_dir))


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines."""
    return reports.order_total_mismatch(lazy_marts(spark, tables_dir)["fct_orders"])


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue and units per UTC day and category."""
    stg = staged_models(spark, tables_dir)
    fct = marts.fct_orders(stg["stg_orders"], stg["stg_order_items"])
    return reports.category_daily_revenue(fct, stg["stg_order_items"])


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest order day, order count and revenue per customer id."""
    m = lazy_marts(spark, tables_dir)
    return reports.customer_order_history(m["fct_orders"], m["dim_customers"])


def repair_order_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact with one complete row per order id, stored with its daily revenue."""
    fct = private_marts(spark, tables_dir)["fct_orders"]
    return repair.repair_order_mart(spark, fct, Warehouse(warehouse_dir(spark)))


def audit_raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and unknown cells per column of the raw extracts."""
    return audit_extracts(read_extracts(spark, tables_dir) | {"products": read_table(spark, tables_dir, "products")})


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return analysis.products_bought_together(clean_order_items(read_extracts(spark, tables_dir, ("order_items",))["order_items"]))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who order again, per month of first order and month since."""
    orders = clean_orders(read_extracts(spark, tables_dir, ("orders",))["orders"])
    return analysis.customer_retention(staging.stg_orders(orders))


def link_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account of each customer id, linked by shared email addresses."""
    return link_accounts(clean_customers(read_extracts(spark, tables_dir, ("customers",))["customers"]))


def forecast_product_demand(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Expected units per product in each of the four weeks from ``start`` on."""
    raw = read_extracts(spark, tables_dir, ("orders", "order_items"))
    orders = staging.stg_orders(clean_orders(raw["orders"]))
    return forecast_demand(read_table(spark, tables_dir, "products"), orders, clean_order_items(raw["order_items"]), start)
