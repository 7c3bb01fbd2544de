"""Subscribing to an order-event topic from a chosen starting position."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.topic import kafka_stream, read_topic, topic_stream


_POSITIONS = "topic_partition int, from_offset long"
# Topic files read per micro-batch unless the caller chooses otherwise.
DEFAULT_FILES_PER_TRIGGER = 1000


def _start_positions_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/_start_offsets"


def start_positions(spark: SparkSession, topic: str, starting: str, checkpoint: str) -> dict[int, int]:
    """The first offset to read per partition, fixed at the query's first start.

    ``earliest`` reads everything.  ``latest`` skips what the topic holds at
    the first start: the next offset of each partition is recorded next to
    the checkpoint, so a restart resumes from the checkpoint whatever
    ``starting`` says.  The record has one row per topic partition.
    """
    path = _start_positions_path(checkpoint)
    try:
        return _read_positions(spark, path)
    except AnalysisException:
        pass
    if starting == "earliest":
        first = spark.createDataFrame([], _POSITIONS)
    elif starting == "latest":
        first = read_topic(spark, topic).groupBy("topic_partition").agg(
            (F.max("msg_offset") + 1).alias("from_offset")
        )
    else:
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    first.coalesce(1).write.mode("errorifexists").json(path)
    return _read_positions(spark, path)


def _read_positions(spark: SparkSession, path: str) -> dict[int, int]:
    rows = spark.read.schema(_POSITIONS).json(path).collect()
    return {int(r["topic_partition"]): int(r["from_offset"]) for r in rows}


def subscribe_events(
    spark: SparkSession,
    topic: str,
    starting: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Stream every message of a topic from ``starting`` on.

    ``topic`` is a stored topic (a Parquet folder or file) or, with
    ``kafka_servers``, the name of a Kafka topic; Kafka keeps starting
    positions and resumption itself.  Use the same ``checkpoint`` for the
    query that consumes the stream.  ``max_files_per_trigger`` bounds each
    micro-batch of a stored topic, so a large backlog is worked off in
    batches of bounded size rather than in one.
    """
    if kafka_servers:
        return kafka_stream(spark, kafka_servers, topic, starting)
    stream = topic_stream(spark, topic, max_files_per_trigger)
    positions = start_positions(spark, topic, starting, checkpoint)
    if not positions:
        return stream
    pairs = [F.lit(x) for p, o in sorted(positions.items()) for x in (p, o)]
    from_offset = F.coalesce(F.create_map(*pairs)[F.col("topic_partition")], F.lit(0))
    return stream.where(F.col("msg_offset") >= from_offset)
