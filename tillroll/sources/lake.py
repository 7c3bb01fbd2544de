"""Copies of staged tables in an object store (``s3a://``, ``gs://``, ``file:``...)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_together
from tillroll.sources.parquet import write_parquet_millis


def lake_copy_path(store_root: str, name: str) -> str:
    return f"{store_root.rstrip('/')}/stage/{name}.parquet"


def publish_copies(tables: dict[str, DataFrame], store_root: str) -> dict[str, str]:
    """Write each table to ``<store_root>/stage/<name>.parquet``, replacing the last copy.

    For S3-compatible stores configure ``fs.s3a.endpoint`` and
    ``fs.s3a.path.style.access`` on the session; the write is the same.
    """
    paths = {name: lake_copy_path(store_root, name) for name in tables}
    run_together({name: (lambda n=name: write_parquet_millis(tables[n], paths[n])) for name in tables})
    return paths


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, rows) per stored Parquet table, counted when collected."""
    parts = [
        spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)
