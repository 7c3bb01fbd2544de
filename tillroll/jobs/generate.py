"""Generate a whole synthetic shop and write it as the raw extract files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import format_iso_timestamp
from tillroll.operators import generate
from tillroll.schemas import EVENT_WIRE, RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_ORDER_ITEM_COLUMNS
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.jsonl import read_jsonl, write_jsonl


def _as_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Render every column as the text a CSV extract carries."""
    out = []
    for name in columns:
        field = df.schema[name]
        if field.dataType.typeName() == "timestamp":
            out.append(format_iso_timestamp(F.col(name)).alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return df.select(*out)


def generate_shop_data(
    spark: SparkSession,
    out_dir: str,
    n_customers: int = 500,
    n_products: int = 200,
    n_orders: int = 2_000,
    seed: int = 7,
    as_of: str = "2026-01-05T00:00:00Z",
    products: DataFrame | None = None,
) -> DataFrame:
    """Write customers.csv, orders.csv, order_items.csv and order_events.jsonl.

    ``products`` replaces the generated catalogue when given.  Returns
    (file, rows) per written file, counted from the files.
    """
    out = out_dir.rstrip("/")
    customers = generate.generate_customers(spark, n_customers, seed, as_of)
    catalogue = products if products is not None else generate.generate_products(spark, n_products, seed)
    items = generate.generate_order_items(catalogue, n_orders, seed)
    orders = generate.generate_orders(items, customers, seed, as_of)
    events = generate.generate_order_events(orders, seed)
    write_csv(_as_text(customers, RAW_CUSTOMER_COLUMNS), f"{out}/customers.csv")
    write_csv(_as_text(orders, RAW_ORDER_COLUMNS), f"{out}/orders.csv")
    write_csv(_as_text(items, RAW_ORDER_ITEM_COLUMNS), f"{out}/order_items.csv")
    wire = events.select(format_iso_timestamp(F.col("event_ts")).alias("event_ts"), *EVENT_WIRE.names[1:])
    write_jsonl(wire, f"{out}/order_events.jsonl")
    written = {
        "customers.csv": read_csv(spark, f"{out}/customers.csv", RAW_CUSTOMER_COLUMNS),
        "orders.csv": read_csv(spark, f"{out}/orders.csv", RAW_ORDER_COLUMNS),
        "order_items.csv": read_csv(spark, f"{out}/order_items.csv", RAW_ORDER_ITEM_COLUMNS),
        "order_events.jsonl": read_jsonl(spark, f"{out}/order_events.jsonl"),
    }
    parts = [df.agg(F.lit(name).alias("file"), F.count(F.lit(1)).alias("rows")) for name, df in written.items()]
    return reduce(DataFrame.unionByName, parts)
