"""Warehouse tables in the Spark catalog.

A table is replaced by writing a new version folder and then pointing the
catalog entry at it.  A failed build therefore leaves the old version in
place and readable, readers never see a half-written table, and views
defined over the table keep working because its name never changes.

The warehouse keeps a log of all versions.  Tables that are replaced together enter it in one file, so whoever
reads tables by the log sees all of the new ones or none.  Old versions stay until
``expire_versions`` deletes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import new_stamp, run_together
from tillroll.sources.parquet import write_parquet


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create ``namespace`` under ``root`` unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")


def _catalog_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]


def point_table(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """Make the catalog table ``name`` read the Parquet data at ``location``.

    Uses catalog metadata only; the data files are not listed or opened.
    """
    if spark.catalog.tableExists(name):
        fresh = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if _catalog_columns(spark, name) == fresh:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


VERSION = "stamp string, name string, location string, expired boolean"
# Version folders that this process wrote; no others are ever deleted.
_written: set[str] = set()


def record_versions(spark: SparkSession, root: str, locations: dict[str, str], expired: bool = False) -> None:
    """Note in the warehouse's log where the newest versions of tables lie, or that these versions are gone."""
    stamp = new_stamp()
    rows = spark.createDataFrame([(stamp, name, location, expired) for name, location in locations.items()], VERSION)
    rows.coalesce(1).write.mode("append").json(f"{root}/versions")  # one file appears whole or not at all


def table_versions(spark: SparkSession, root: str) -> DataFrame:
    """(name, version, location) of every stored version, numbered from 1 for each table in the order they were made."""
    try:
        log = spark.read.schema(VERSION).json(f"{root}/versions")
    except AnalysisException:
        return spark.createDataFrame([], "name string, version bigint, location string")
    made = log.groupBy("name", "location").agg(F.min("stamp").alias("stamp"), F.bool_or("expired").alias("expired"))
    version = F.row_number().over(Window.partitionBy("name").orderBy("stamp")).cast("bigint")
    return made.withColumn("version", version).where("NOT expired").select("name", "version", "location")


def current_versions(spark: SparkSession, root: str, *names: str) -> dict[str, str]:
    """Where the newest versions of these tables lie, as of one moment; tables that were never stored are left out."""
    newest = table_versions(spark, root).where(F.col("name").isin(*names)).groupBy("name").agg(F.max_by("location", "version").alias("location"))
    return {row["name"]: row["location"] for row in newest.collect()}


def attach_tables(spark: SparkSession, root: str, *names: str) -> None:
    """Point the catalog at the newest stored version of each table.

    The catalog of a session without a shared metastore starts empty; the
    tables that earlier processes stored under ``root`` become readable again.
    """
    for name, location in current_versions(spark, root, *names).items():
        ensure_namespace(spark, name.split(".")[0], root)
        point_table(spark, name, location, spark.read.parquet(location).schema)


def replace_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write a new version of every table, by name, and swap them in together once all are written.

    Returns the versions' locations, whose data never changes afterwards.
    """
    locations = {name: f"{root}/{name.replace('.', '/')}/v-{new_stamp()}" for name in tables}
    run_together({name: (lambda n=name: write_parquet(tables[n], locations[n])) for name in tables})
    _written.update(locations.values())
    spark = next(iter(tables.values())).sparkSession
    record_versions(spark, root, locations)
    for name, location in locations.items():
        point_table(spark, name, location, tables[name].schema)
    return locations


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` as a new version of table ``name`` and swap it in; returns the version's location."""
    return replace_tables({name: df}, root)[name]


def expire_versions(spark: SparkSession, root: str, names: list[str], keep: int = 2) -> None:
    """Delete all but the newest ``keep`` versions of these tables.

    The current version always stays, and so do versions that another process
    made.  Queries that began on a deleted version before it was replaced fail.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    newest_first = Window.partitionBy("name").orderBy(F.desc("version"))
    stored = table_versions(spark, root).where(F.col("name").isin(*names)).withColumn("age", F.row_number().over(newest_first))
    old = {row["location"]: row["name"] for row in stored.where(F.col("age") > keep).collect()}
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for location in sorted(_written & old.keys()):
        record_versions(spark, root, {old[location]: location}, expired=True)  # first, so that no one starts to read it
        path = hadoop.Path(location)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(location)


def create_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """(Re)define a persistent view; it always reads current table data."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def warehouse_scan(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The newest stored version of each table, such as ``mart.fct_orders``, all as of one moment.

    Tables that a job replaces meanwhile are read as they were, so they fit each other.
    """
    return {name: spark.read.parquet(location) for name, location in current_versions(spark, root, *names).items()}
