"""Generation queries sized by the given tables.

Generated volumes follow the given data: as many new orders as the order
extract has rows, drawn from the given catalogue and customers, so the
work grows with the inputs.  ``AS_OF`` pins generated instants; no clock
is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.generate import generate_shop_data as write_shop_data
from tillroll.operators import generate
from tillroll.operators.cleaning import clean_orders
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

SEED = 7
AS_OF = "2026-07-01T00:00:00Z"


def _n_orders(spark: SparkSession, tables_dir: str) -> int:
    return read_table(spark, tables_dir, "shop_orders").count()


def generate_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines for as many new orders as the order extract has rows."""
    products = read_table(spark, tables_dir, "products")
    return generate.generate_order_items(products, _n_orders(spark, tables_dir), SEED)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New orders over generated lines and the extract's customers."""
    items = generate_order_items(spark, tables_dir)
    customers = read_table(spark, tables_dir, "shop_customers").select(F.col("customer_id"))
    return generate.generate_orders(items, customers, SEED, AS_OF)


def generate_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle events derived from every cleaned order row."""
    return generate.generate_order_events(clean_orders(read_table(spark, tables_dir, "shop_orders")), SEED)


def generate_shop_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shop as large as the given one, written as extract files; rows per file."""
    counts = {
        name: read_table(spark, tables_dir, name).count()
        for name in ("shop_customers", "products", "shop_orders")
    }
    return write_shop_data(
        spark,
        f"{run_dir(spark, 'generate_shop_data')}/raw",
        n_customers=counts["shop_customers"],
        n_products=counts["products"],
        n_orders=counts["shop_orders"],
        seed=SEED,
        as_of=AS_OF,
        products=read_table(spark, tables_dir, "products"),
    )
