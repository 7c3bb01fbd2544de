"""Order-event messages: decoding, the landing rules, encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json import json_objects
from tillroll.functions.numeric import cast_money
from tillroll.functions.time import coerce_timestamp, format_iso_timestamp
from tillroll.schemas import EVENT_WIRE

# Fields that must be present for an event to land, in reporting order.
REQUIRED_FIELDS = ("event_ts", "order_id", "event_type")
CONFORMED_COLUMNS = (
    "topic_partition", "msg_offset", "event_ts", "order_id", "event_type", "amount",
    "customer_id", "source", "violation",
)


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message value (UTF-8 JSON) into the six event fields.

    The key is ignored.  Unknown fields are ignored and absent ones are NULL.  A
    text field that holds another value takes its JSON text, such as ``5``;
    ``amount`` is NULL unless it holds a number that a double can hold.  A
    NULL, empty or malformed value gives NULL in all six fields.  Returns
    topic_partition, msg_offset, the ``keep`` columns and the fields.
    """
    objects = json_objects(F.col("msg_value").cast("string"), EVENT_WIRE)
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount")).alias("amount")
    return messages.select("topic_partition", "msg_offset", *keep, F.inline_outer(objects)).select(
        "topic_partition", "msg_offset", *keep, *[amount if name == "amount" else name for name in EVENT_WIRE.names]
    )


def violation(*required: str) -> Column:
    """The first required field that is NULL, or NULL when all are present."""
    expr = F.lit(None).cast("string")
    for name in reversed(required):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def conform_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type decoded events for landing and name the violation of each bad row.

    ``event_ts`` becomes a UTC instant (ISO-8601, microseconds kept) and
    ``amount`` exact cents; text fields are unchanged.  ``violation`` is
    NULL for rows that may land.
    """
    typed = decoded.select(
        "topic_partition", "msg_offset", *keep,
        coerce_timestamp(F.col("event_ts")).alias("event_ts"),
        "order_id", "event_type",
        cast_money(F.col("amount")).alias("amount"),
        "customer_id", "source",
    )
    return typed.withColumn("violation", violation(*REQUIRED_FIELDS)).select(*CONFORMED_COLUMNS, *keep)


def encode_events(landed: DataFrame) -> DataFrame:
    """Keyed messages: the order id as key, the event as a UTF-8 JSON value.

    Instants are written with microseconds and a ``+00:00`` offset; NULL
    fields are written as JSON null.
    """
    value = F.to_json(
        F.struct(
            format_iso_timestamp(F.col("event_ts")).alias("event_ts"),
            "order_id", "customer_id", "event_type", "amount", "source",
        ),
        {"ignoreNullFields": "false"},
    )
    return landed.select(
        F.col("order_id").cast("binary").alias("msg_key"), value.cast("binary").alias("msg_value")
    )
