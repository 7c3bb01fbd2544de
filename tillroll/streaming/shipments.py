"""Alerts for paid orders whose shipment isn't reported in time.

Each micro-batch is reduced to one row per order it names, with the first
arrivals of its payment and its shipment, and stored under the batch's number.
First and last arrivals can be combined in any order, so neither the cut into
batches nor the order of partitions matters, and a batch that is repeated after
a restart replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.text import strip_text
from tillroll.functions.time import shift_timestamp
from tillroll.operators.events import conform_events, decode_events

# The longest time between an order and one of its events.
SHIPMENT_LIMIT = dt.timedelta(minutes=240)
ARRIVALS = "order_id string, paid_at timestamp, shipped_at timestamp, latest timestamp"


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Per order id, when its first PAID and SHIPPED messages arrived, and the latest message.

    Messages that don't land, and those of other types, only show how far the
    topic has come; they share the row without an order id.
    """
    keep = ("broker_ts",)
    typed = conform_events(decode_events(messages, keep=keep), keep=keep).select(
        "broker_ts", "order_id", F.when(F.col("violation").isNull(), F.upper(strip_text(F.col("event_type")))).alias("kind")
    )

    def arrived(kind: str):
        return F.min(F.when(F.col("kind") == kind, F.col("broker_ts")))

    return typed.groupBy(F.when(F.col("kind").isin("PAID", "SHIPPED"), F.col("order_id")).alias("order_id")).agg(
        arrived("PAID").alias("paid_at"), arrived("SHIPPED").alias("shipped_at"), F.max("broker_ts").alias("latest")
    )


def watch_shipments(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow a stream of topic messages, bringing the arrivals under ``path`` up to date after each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        first_arrivals(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def overdue_shipments(spark: SparkSession, path: str, limit: dt.timedelta = SHIPMENT_LIMIT) -> DataFrame:
    """The alerts as of the latest micro-batch: orders not shipped within ``limit`` of their payment.

    An order is overdue once any message has arrived after ``due_at`` and no
    shipment had by then.  ``shipped_at`` closes the alert; it is NULL while it is open.
    """
    minutes = limit / dt.timedelta(minutes=1)
    if minutes < 1 or minutes % 1:
        raise ValueError(f"the limit must be a positive number of whole minutes, not {limit}")
    stored = spark.read.schema(ARRIVALS).parquet(path)
    now = stored.agg(F.max("latest")).scalar()
    orders = stored.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("paid_at").alias("paid_at"), F.min("shipped_at").alias("shipped_at")
    )
    due = orders.select("order_id", "paid_at", shift_timestamp(F.col("paid_at"), minutes=int(minutes)).alias("due_at"), "shipped_at")
    return due.where((F.col("due_at") < now) & (F.col("shipped_at").isNull() | (F.col("shipped_at") > F.col("due_at"))))
