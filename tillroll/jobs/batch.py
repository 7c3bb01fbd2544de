"""The batch flow: raw extracts -> lake -> warehouse raw tables -> marts.

Each step is one Spark job over whole tables.  Steps replace their outputs,
so running the flow twice over the same extracts leaves identical tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.operators.cleaning import clean_customers, clean_order_items, clean_orders
from tillroll.operators.marts import dim_customers, fct_orders, fct_revenue_daily
from tillroll.operators.quality import MART_CHECKS, failure_counts
from tillroll.operators.staging import STAGING_MODELS, staging_view_sql
from tillroll.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_ORDER_ITEM_COLUMNS, STAGED
from tillroll.sources.csv import read_csv
from tillroll.sources.lake import publish_copies, row_counts
from tillroll.sources.parquet import read_parquet, write_parquet_millis
from tillroll.session import run_together
from tillroll.sources.warehouse import (
    attach_tables, create_view, ensure_namespace, expire_versions, replace_table, replace_tables, table_versions,
)

STAGED_NAMES = ("customers", "orders", "order_items")
CLEANERS = {"customers": clean_customers, "orders": clean_orders, "order_items": clean_order_items}
CSV_FILES = {
    "customers": ("customers.csv", RAW_CUSTOMER_COLUMNS),
    "orders": ("orders.csv", RAW_ORDER_COLUMNS),
    "order_items": ("order_items.csv", RAW_ORDER_ITEM_COLUMNS),
}
CHECK_RESULT = StructType([
    StructField("check_name", StringType()), StructField("status", StringType()),
    StructField("failures", LongType()),
])


@dataclass(frozen=True)
class Warehouse:
    """Where the warehouse lives: a root folder and the two namespaces."""

    root: str
    raw: str = "raw"
    mart: str = "mart"


def staged_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/{name}.parquet"


def stage_raw_extracts(
    spark: SparkSession, extracts: dict[str, DataFrame], lake_root: str, store_root: str | None = None
) -> DataFrame:
    """Clean the three extracts and stage them in the lake as Parquet.

    Instants are stored at millisecond precision.  With ``store_root``, a
    copy of each staged table is published to the object store.  Returns
    (table_name, rows) per staged table.
    """
    paths = {name: staged_path(lake_root, name) for name in extracts}
    run_together({
        name: (lambda n=name: write_parquet_millis(CLEANERS[n](extracts[n]), paths[n])) for name in extracts
    })
    if store_root is not None:
        staged = {name: read_parquet(spark, path, STAGED[name]) for name, path in paths.items()}
        publish_copies(staged, store_root)
    return row_counts(spark, paths)


def stage_files(spark: SparkSession, raw_dir: str, lake_root: str, store_root: str | None = None) -> DataFrame:
    """Stage the CSV extracts ``customers.csv``, ``orders.csv`` and ``order_items.csv``."""
    extracts = {
        name: read_csv(spark, f"{raw_dir.rstrip('/')}/{file}", columns)
        for name, (file, columns) in CSV_FILES.items()
    }
    return stage_raw_extracts(spark, extracts, lake_root, store_root)


def load_raw_tables(
    spark: SparkSession, lake_root: str, warehouse: Warehouse, names: tuple[str, ...] = STAGED_NAMES
) -> DataFrame:
    """Replace the raw warehouse tables with the staged lake tables, all at once.

    Staged tables are read with their declared schemas and bound by column
    name.  Returns (table_name, rows) per raw table.
    """
    ensure_namespace(spark, warehouse.raw, warehouse.root)
    staged = {
        f"{warehouse.raw}.{name}": read_parquet(spark, staged_path(lake_root, name), STAGED[name]).select(*STAGED[name].names) for name in names
    }
    locations = replace_tables(staged, warehouse.root)
    return row_counts(spark, {name: locations[f"{warehouse.raw}.{name}"] for name in names})


def expire_raw_versions(spark: SparkSession, warehouse: Warehouse, keep: int = 2) -> DataFrame:
    """Delete all but the newest ``keep`` versions of the raw tables; returns (table_name, version, rows) of those left."""
    names = [f"{warehouse.raw}.{name}" for name in STAGED_NAMES]
    expire_versions(spark, warehouse.root, names, keep)
    left = {(r["name"], r["version"]): r["location"] for r in table_versions(spark, warehouse.root).collect() if r["name"] in names}
    counts = [
        spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.split(".")[1]).alias("table_name"), F.lit(version).cast("bigint").alias("version"), "rows"
        )
        for (name, version), location in sorted(left.items())
    ]
    return reduce(DataFrame.union, counts)


def create_staging_views(spark: SparkSession, warehouse: Warehouse, models=tuple(STAGING_MODELS)) -> None:
    """Define the staging views over the current raw tables."""
    for model in models:
        create_view(spark, f"{warehouse.raw}.{model}", staging_view_sql(model, warehouse.raw))


def _failure_counts(spark: SparkSession, checks, tables: dict[str, DataFrame]) -> dict[str, int]:
    return {row["check_name"]: row["failures"] for row in failure_counts(tables, checks).collect()}


def build_marts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build the staging views, the three marts and their seven checks.

    The daily revenue mart depends on the order fact: it is rebuilt, and its
    checks run, only when all fct_orders checks pass; otherwise its previous
    version stays in place and its checks are reported as skipped.  Returns
    (check_name, status, failures) per check.
    """
    attach_tables(spark, warehouse.root, *[f"{warehouse.raw}.{name}" for name in STAGED_NAMES])
    ensure_namespace(spark, warehouse.mart, warehouse.root)
    create_staging_views(spark, warehouse)
    stg = {model: spark.table(f"{warehouse.raw}.{model}") for model in STAGING_MODELS}
    mart = f"{warehouse.mart}."
    built = replace_tables({
        mart + "dim_customers": dim_customers(stg["stg_customers"]), mart + "fct_orders": fct_orders(stg["stg_orders"], stg["stg_order_items"]),
    }, warehouse.root)
    tables = {name.removeprefix(mart): spark.read.parquet(location) for name, location in built.items()}
    first = [c for c in MART_CHECKS if c.table in tables]
    counts = _failure_counts(spark, first, tables)
    gate_open = all(counts[c.name] == 0 for c in first if c.table == "fct_orders")
    if gate_open:
        daily_location = replace_table(
            fct_revenue_daily(tables["fct_orders"]), mart + "fct_revenue_daily", warehouse.root
        )
        tables["fct_revenue_daily"] = spark.read.parquet(daily_location)
        counts.update(_failure_counts(spark, [c for c in MART_CHECKS if c.table == "fct_revenue_daily"], tables))
    rows = []
    for check in MART_CHECKS:
        n = counts.get(check.name)
        status = "skipped" if n is None else ("pass" if n == 0 else "fail")
        rows.append((check.name, status, n))
    return spark.createDataFrame(rows, CHECK_RESULT)


def run_batch_flow(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    lake_root: str,
    warehouse: Warehouse,
    store_root: str | None = None,
) -> DataFrame:
    """Stage, load and build in this order; an error in a step stops the flow."""
    stage_raw_extracts(spark, extracts, lake_root, store_root).collect()
    load_raw_tables(spark, lake_root, warehouse).collect()
    return build_marts(spark, warehouse)
