"""Queries that run the batch flow's jobs over the given extracts.

Each run stages into a fresh lake folder and object-store root; the
warehouse namespaces ``raw`` and ``mart`` live below the session's shared
folder and are updated in place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import batch
from tillroll.jobs.pseudonyms import pseudonymise
from tillroll.operators.cleaning import clean_customers, clean_orders
from tillroll.plans.events import LOG, land_topic
from tillroll.schemas import STAGED
from tillroll.session import run_dir, warehouse_dir
from tillroll.sources.lake import publish_copies, row_counts
from tillroll.sources.parquet import read_parquet
from tillroll.sources.tables import read_extracts, table_path
from tillroll.streaming.landing import landed_events


def _roots(spark: SparkSession, label: str) -> tuple[str, str]:
    work = run_dir(spark, label)
    return f"{work}/lake/stage_parquet", f"{work}/object_store"


def stage_raw_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged row counts after cleaning the extracts into the lake (and its copy)."""
    lake, store = _roots(spark, "stage_raw_extracts")
    return batch.stage_raw_extracts(spark, read_extracts(spark, tables_dir), lake, store)


def publish_lake_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staged tables as published to the object store."""
    lake, store = _roots(spark, "publish_lake_copy")
    batch.stage_raw_extracts(spark, read_extracts(spark, tables_dir), lake).collect()
    staged = {name: read_parquet(spark, batch.staged_path(lake, name), STAGED[name]) for name in batch.STAGED_NAMES}
    return row_counts(spark, publish_copies(staged, store))


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw warehouse tables after a full refresh."""
    lake, store = _roots(spark, "load_raw_tables")
    batch.stage_raw_extracts(spark, read_extracts(spark, tables_dir), lake, store).collect()
    return batch.load_raw_tables(spark, lake, batch.Warehouse(warehouse_dir(spark)))


def expire_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of the raw tables that are left after four loads, with their rows."""
    lake, _ = _roots(spark, "expire_table_versions")
    warehouse = batch.Warehouse(run_dir(spark, "expiring_warehouse"))
    batch.stage_raw_extracts(spark, read_extracts(spark, tables_dir), lake).collect()
    for _ in range(4):
        batch.load_raw_tables(spark, lake, warehouse).collect()
    return batch.expire_raw_versions(spark, warehouse)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of building the marts over freshly loaded raw tables."""
    lake, store = _roots(spark, "build_marts")
    warehouse = batch.Warehouse(warehouse_dir(spark))
    batch.stage_raw_extracts(spark, read_extracts(spark, tables_dir), lake, store).collect()
    batch.load_raw_tables(spark, lake, warehouse).collect()
    return batch.build_marts(spark, warehouse)


def run_batch_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of the whole flow: stage, load, build."""
    lake, store = _roots(spark, "run_batch_flow")
    warehouse = batch.Warehouse(warehouse_dir(spark))
    return batch.run_batch_flow(spark, read_extracts(spark, tables_dir), lake, warehouse, store)


def pseudonymise_shop_data(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The orders of a copy of customers, orders and landed events without ids and emails of customers.

    Without a ``secret`` each copy gets a random one, so its pseudonyms match no other copy.
    """
    raw = read_extracts(spark, tables_dir, ("customers", "orders"))
    landed = land_topic(spark, table_path(tables_dir, LOG), "pseudonymised_events", "pseudonymised_events")
    tables = {
        "customers": clean_customers(raw["customers"]), "orders": clean_orders(raw["orders"]),
        "events": landed_events(spark, landed),
    }
    paths = pseudonymise(tables, secret or secrets.token_hex(32), run_dir(spark, "pseudonymised"))
    return spark.read.parquet(paths["orders"])
