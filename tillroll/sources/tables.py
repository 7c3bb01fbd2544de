"""Input tables kept as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import spark_context

# Keys that spread each input table evenly over tasks.
SPREAD_KEYS = {
    "shop_customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "product_id"),
    "order_event_log": ("topic_partition", "msg_offset"),
}


# A scan of fewer tasks is small, but may be uneven: a file's parts can all lie in one row group.
SMALL_SCAN_TASKS = 8


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, *keys: str, always: bool = False) -> DataFrame:
    """Hash-distribute over all cores an input that very few tasks would scan.

    Small inputs stored as one file with one row group are read by one task;
    the per-row parsing that follows would then run on one core.  Inputs that
    scan in ``SMALL_SCAN_TASKS`` or more are returned unchanged, so no shuffle is added at
    scale.  ``always`` distributes those too: a file of one row group may be cut into many
    scan tasks of which one gets all rows, so costly work on few files needs it.  Hashing
    on keys keeps task retries deterministic.
    """
    context = spark_context(df.sparkSession)
    if context is None:
        return df  # task counts are not visible to a Spark Connect client
    tasks = df.rdd.getNumPartitions()
    if tasks < SMALL_SCAN_TASKS:
        return df.repartition(context.defaultParallelism, *keys)
    return df.repartition(max(tasks, context.defaultParallelism), *keys) if always else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, spread over all cores if it is small."""
    df = spark.read.parquet(table_path(tables_dir, name))
    keys = SPREAD_KEYS.get(name)
    return spread(df, *keys) if keys else df


EXTRACTS = {"customers": "shop_customers", "orders": "shop_orders", "order_items": "order_items"}


def read_extracts(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = tuple(EXTRACTS)) -> dict[str, DataFrame]:
    """The raw text extracts of the shop, keyed by their staged names."""
    return {name: read_table(spark, tables_dir, EXTRACTS[name]) for name in names}
