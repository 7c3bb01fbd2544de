"""Declared schemas of every stored layer of the flow."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw extracts: every value is text, exactly as written in the CSV file.
RAW_CUSTOMER_COLUMNS = ("customer_id", "email", "state", "created_at")
RAW_ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "order_total")
RAW_ORDER_ITEM_COLUMNS = ("order_id", "product_id", "category", "unit_price", "quantity", "line_amount")

# Staged lake tables and the warehouse raw tables loaded from them.
STAGED_CUSTOMERS = _schema(
    ("customer_id", StringType()), ("email", StringType()), ("state", StringType()),
    ("created_at", TimestampType()),
)
STAGED_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("order_ts", TimestampType()),
    ("status", StringType()), ("order_total", DoubleType()),
)
STAGED_ORDER_ITEMS = _schema(
    ("order_id", StringType()), ("product_id", StringType()), ("category", StringType()),
    ("unit_price", DoubleType()), ("quantity", LongType()), ("line_amount", DoubleType()),
)
STAGED = {"customers": STAGED_CUSTOMERS, "orders": STAGED_ORDERS, "order_items": STAGED_ORDER_ITEMS}

# Product catalogue used by the data generator.
PRODUCTS = _schema(("product_id", StringType()), ("category", StringType()), ("price", DoubleType()))

# A message topic: one row per delivered message.
TOPIC = _schema(
    ("topic_partition", IntegerType()), ("msg_offset", LongType()), ("broker_ts", TimestampType()),
    ("msg_key", BinaryType()), ("msg_value", BinaryType()),
)

# An order event as it travels in a message value (JSON).
EVENT_WIRE = _schema(
    ("event_ts", StringType()), ("order_id", StringType()), ("customer_id", StringType()),
    ("event_type", StringType()), ("amount", DoubleType()), ("source", StringType()),
)

# The landing table of order events (column order differs from the wire).
LANDED_EVENT_COLUMNS = ("event_ts", "order_id", "event_type", "amount", "customer_id", "source", "inserted_at")
LANDED_EVENTS = _schema(
    ("event_ts", TimestampType()), ("order_id", StringType()), ("event_type", StringType()),
    ("amount", DecimalType(12, 2)), ("customer_id", StringType()), ("source", StringType()),
    ("inserted_at", TimestampType()),
)
QUARANTINE_COLUMNS = ("topic_partition", "msg_offset", "msg_value", "violation")
