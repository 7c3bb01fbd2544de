"""Queries over the order-event topic: codecs, landing, replay, counts.

The topic is the ``order_event_log`` table: one row per delivered message.
Streaming queries read it from the earliest offset with ``availableNow``
and return what their sinks hold once everything has been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.time import format_iso_timestamp as iso_text
from tillroll.functions.time import utc_date
from tillroll.jobs.close import close_revenue
from tillroll.operators import analysis, audit, events, reports
from tillroll.operators.cleaning import clean_orders
from tillroll.operators.staging import stg_orders
from tillroll.schemas import EVENT_WIRE
from tillroll.session import run_dir, warehouse_dir
from tillroll.sources.jsonl import read_jsonl, write_jsonl
from tillroll.sources.tables import read_extracts, read_table, table_path
from tillroll.sources.topic import publish_messages, read_topic
from tillroll.streaming import counts, landing, shipments
from tillroll.streaming.replay import replay_log
from tillroll.streaming.subscribe import subscribe_events as subscribe

LOG = "order_event_log"
PUBLISHED_PARTITIONS = 8
REPLAY_PER_TRIGGER = 5_000


def decode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the log decoded into the six event fields."""
    return events.decode_events(read_table(spark, tables_dir, LOG))


def conform_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages typed for landing, with their violation."""
    return events.conform_events(decode_order_events(spark, tables_dir))


def format_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event instants rendered as ISO-8601 text in UTC."""
    conformed = conform_order_events(spark, tables_dir).where(F.col("event_ts").isNotNull())
    return conformed.select(
        "topic_partition", "msg_offset", "event_ts", iso_text(F.col("event_ts")).alias("event_ts_text")
    )


def jsonl_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events with an order id, written as JSON lines and read back."""
    decoded = decode_order_events(spark, tables_dir).where(F.col("order_id").isNotNull())
    path = f"{run_dir(spark, 'jsonl_round_trip')}/order_events.jsonl"
    write_jsonl(decoded.select(*EVENT_WIRE.names), path)
    return read_jsonl(spark, path, EVENT_WIRE)


def subscribe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the topic delivers from the earliest offset."""
    work = run_dir(spark, "subscribe_events")
    stream = subscribe(spark, table_path(tables_dir, LOG), "earliest", f"{work}/checkpoint")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{work}/messages")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages")


def start_landing(spark: SparkSession, topic: str, work: str, table: str) -> tuple[landing.LandingTarget, StreamingQuery]:
    """Start to land a whole topic into fresh landing tables named after ``table``."""
    target = landing.LandingTarget(table=table)
    landing.create_landing_tables(spark, target, warehouse_dir(spark), replace=True)
    checkpoint = f"{work}/checkpoint"
    return target, landing.land_events(subscribe(spark, topic, "earliest", checkpoint), target, checkpoint)


def land_topic(spark: SparkSession, topic: str, label: str, table: str = "order_events") -> landing.LandingTarget:
    """Land a whole topic into fresh landing tables named after ``table`` and wait until done."""
    target, query = start_landing(spark, topic, run_dir(spark, label), table)
    query.awaitTermination()
    return target


def land_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table after the whole log has been streamed in."""
    target = land_topic(spark, table_path(tables_dir, LOG), "land_order_events")
    return landing.landed_events(spark, target)


def quarantine_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages kept aside because they break the landing rules."""
    target = land_topic(spark, table_path(tables_dir, LOG), "quarantine_order_events", "quarantine_order_events")
    return landing.quarantined_messages(spark, target)


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read per micro-batch while landing the log."""
    target = land_topic(spark, table_path(tables_dir, LOG), "batch_row_counts", "batch_row_counts")
    return landing.batch_row_counts(spark, target)


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events per event type, largest first."""
    return reports.event_type_counts(_landable(spark, tables_dir))


def event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of landed events."""
    return reports.event_count(_landable(spark, tables_dir))


def encode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events encoded as keyed JSON messages."""
    return events.encode_events(_landable(spark, tables_dir))


def publish_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events published to a new topic, as read back from it."""
    topic = f"{run_dir(spark, 'published_topic')}/order_events"
    messages = events.encode_events(_landable(spark, tables_dir))
    publish_messages(messages, topic, PUBLISHED_PARTITIONS)
    return read_topic(spark, topic).select("topic_partition", "msg_offset", "msg_key", "msg_value")


def replay_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log replayed as a stream of at most 5,000 messages per micro-batch."""
    work = run_dir(spark, "replay_event_log")
    return replay_log(spark, table_path(tables_dir, LOG), REPLAY_PER_TRIGGER, work)


def _running_result(session: SparkSession, tables_dir: str, work: str, build) -> DataFrame:
    """Keep the result of ``build`` as a stream over the log; returns it once the log is read.

    The stream keeps its counts in checkpointed state and writes a snapshot per
    micro-batch.
    """
    result = build(subscribe(session, table_path(tables_dir, LOG), "earliest", f"{work}/counts"))
    counts.start_counts(result, f"{work}/snapshots", f"{work}/counts").awaitTermination()
    return counts.latest_snapshot(session, f"{work}/snapshots", result.schema)


def streaming_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type counts kept by a stateful stream over the log, which a second stream lands meanwhile."""
    work = run_dir(spark, "streaming_event_type_counts")
    _, landed = start_landing(spark, table_path(tables_dir, LOG), f"{work}/landing", "counted_events")
    result = _running_result(counts.counting_session(spark), tables_dir, work, counts.event_type_counts_stream)
    landed.awaitTermination()
    return result


def streaming_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total count kept by a stateful stream over the log, once it is read."""
    work = run_dir(spark, "streaming_event_count")
    return _running_result(counts.counting_session(spark), tables_dir, work, counts.event_count_stream)


def live_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and revenue per hour, kept by a stateful stream that counts each payment once."""
    work = run_dir(spark, "live_hourly_revenue")
    return _running_result(counts.payments_session(spark), tables_dir, work, counts.hourly_revenue_stream)


def alert_overdue_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders whose shipment wasn't reported in time, followed by a stream over the log."""
    work = run_dir(spark, "alert_overdue_shipments")
    messages = subscribe(spark, table_path(tables_dir, LOG), "earliest", f"{work}/checkpoint")
    shipments.watch_shipments(messages, f"{work}/arrivals", f"{work}/checkpoint").awaitTermination()
    return shipments.overdue_shipments(spark, f"{work}/arrivals")


def audit_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types that the log's messages carry."""
    return audit.audit_event_fields(read_table(spark, tables_dir, LOG))


def nightly_revenue_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's close changed in the stored daily revenue.

    The first half of the days is closed at once and the second half after it, as
    when a job catches up after an outage.
    """
    log, root = read_table(spark, tables_dir, LOG), run_dir(spark, "nightly_revenue_close")
    first, last = log.agg(utc_date(F.min("broker_ts")), utc_date(F.max("broker_ts"))).first()
    if first is not None:
        close_revenue(spark, log, root, through=first + (last - first) / 2)
    return close_revenue(spark, log, root)


def reconcile_orders_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that only the extract or only the events know, or whose amounts differ."""
    orders = stg_orders(clean_orders(read_extracts(spark, tables_dir, ("orders",))["orders"]))
    return analysis.reconcile_orders_with_events(orders, _landable(spark, tables_dir))


def _landable(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The log's messages that satisfy the landing rules (the rows that land)."""
    log = read_table(spark, tables_dir, LOG)
    decoded = events.decode_events(log, keep=keep)
    return events.conform_events(decoded, keep=keep).where(F.col("violation").isNull())


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First PLACED, PAID and SHIPPED instants per order from the landable events."""
    return reports.order_lifecycle(_landable(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landable events per arrival-delay bucket."""
    return reports.late_event_report(_landable(spark, tables_dir, keep=("broker_ts",)))
