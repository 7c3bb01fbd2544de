"""The end-to-end pipeline: generate extracts, stage, load, build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch import Warehouse, build_marts, load_raw_tables, stage_files
from tillroll.jobs.generate import generate_shop_data


def run_pipeline(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse,
    n_customers: int = 500,
    n_products: int = 200,
    n_orders: int = 2_000,
    seed: int = 7,
    as_of: str = "2026-01-05T00:00:00Z",
) -> DataFrame:
    """Generate raw files under ``<root>/raw``, then run the batch flow on them.

    Stages into ``<root>/lake`` with a copy under ``<root>/object_store``.
    Each step replaces its outputs, so the pipeline is safe to repeat; an
    error stops it at the failing step.  Returns the check results.
    """
    base = root.rstrip("/")
    generate_shop_data(spark, f"{base}/raw", n_customers, n_products, n_orders, seed, as_of).collect()
    stage_files(spark, f"{base}/raw", f"{base}/lake", f"{base}/object_store").collect()
    load_raw_tables(spark, f"{base}/lake", warehouse).collect()
    return build_marts(spark, warehouse)
