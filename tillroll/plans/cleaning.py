"""Queries over the raw extracts: cleaning, coercion and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.numeric import cast_money as money
from tillroll.functions.numeric import cast_quantity as narrow_quantity
from tillroll.functions.numeric import coerce_numeric as to_number
from tillroll.functions.numeric import line_amount as amount_of
from tillroll.functions.text import normalize_text as tidy
from tillroll.functions.time import coerce_timestamp as to_instant
from tillroll.functions.time import shift_timestamp as shift
from tillroll.functions.time import start_of_utc_day, truncate_to_millis
from tillroll.operators import cleaning
from tillroll.schemas import RAW_ORDER_COLUMNS, STAGED_ORDERS
from tillroll.session import run_dir
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.parquet import read_parquet, write_parquet_millis
from tillroll.sources.tables import read_table


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer extract."""
    return cleaning.clean_customers(read_table(spark, tables_dir, "shop_customers"))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order extract."""
    return cleaning.clean_orders(read_table(spark, tables_dir, "shop_orders"))


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order-line extract."""
    return cleaning.clean_order_items(read_table(spark, tables_dir, "order_items"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer email and state in the cleaning form and the staging form."""
    raw = read_table(spark, tables_dir, "shop_customers")
    return raw.select(
        "customer_id",
        tidy(F.col("email"), "lower", "clean").alias("email_clean"),
        tidy(F.col("state"), "upper", "clean").alias("state_clean"),
        tidy(F.col("email"), "lower", "stage").alias("email_trim"),
        tidy(F.col("state"), "upper", "stage").alias("state_trim"),
    )


def coerce_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order time text next to its parsed UTC instant (microseconds kept)."""
    raw = read_table(spark, tables_dir, "shop_orders")
    return raw.select(
        "order_id", F.col("order_ts").alias("order_ts_text"), to_instant(F.col("order_ts")).alias("order_ts")
    )


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order total text next to its value, NULL or zero when invalid."""
    raw = read_table(spark, tables_dir, "shop_orders")
    return raw.select(
        "order_id",
        F.col("order_total").alias("order_total_text"),
        to_number(F.col("order_total")).alias("total_or_null"),
        to_number(F.col("order_total"), default=0.0).alias("total_or_zero"),
    )


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line's unit price times quantity, rounded to the cent."""
    items = clean_order_items(spark, tables_dir)
    return items.select(
        "order_id", "unit_price", "quantity", amount_of(F.col("unit_price"), F.col("quantity")).alias("amount")
    )


def shift_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order instants moved back 60 days and 1,440 minutes, and on 240 minutes."""
    orders = clean_orders(spark, tables_dir)
    ts = F.col("order_ts")
    return orders.select(
        "order_id", "order_ts",
        shift(ts, days=-60, minutes=-1440).alias("earlier"),
        shift(ts, minutes=240).alias("later"),
    )


def truncate_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order instants truncated to the millisecond and to the UTC day."""
    parsed = coerce_timestamp(spark, tables_dir)
    ts = F.col("order_ts")
    return parsed.select(
        "order_id", "order_ts",
        truncate_to_millis(ts).alias("order_ts_ms"),
        start_of_utc_day(ts).alias("order_day"),
    )


def cast_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned line amounts as exact cents."""
    items = clean_order_items(spark, tables_dir)
    return items.select("order_id", "line_amount", money(F.col("line_amount")).alias("amount_cents"))


def cast_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned line quantities narrowed to int."""
    items = clean_order_items(spark, tables_dir)
    return items.select("order_id", "quantity", narrow_quantity(F.col("quantity")).alias("quantity_int"))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order extract written as header CSV and read back by header."""
    path = f"{run_dir(spark, 'csv_round_trip')}/orders.csv"
    write_csv(read_table(spark, tables_dir, "shop_orders").select(*RAW_ORDER_COLUMNS), path)
    return read_csv(spark, path, RAW_ORDER_COLUMNS)


def stage_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders written as millisecond Parquet and read back with the declared schema."""
    path = f"{run_dir(spark, 'stage_parquet_round_trip')}/orders.parquet"
    write_parquet_millis(clean_orders(spark, tables_dir), path)
    declared = StructType([*STAGED_ORDERS.fields, StructField("note", StringType())])
    return read_parquet(spark, path, declared)
