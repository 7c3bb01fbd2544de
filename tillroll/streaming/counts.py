"""Running counts of landed order events, kept by a stateful stream.

The counts live in Spark's checkpointed state store; after every
micro-batch the complete, updated result is written as a snapshot keyed by
batch id, so the latest snapshot is always the count over everything read.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.functions.numeric import MONEY_SUM_TYPE
from tillroll.functions.text import strip_text
from tillroll.functions.time import start_of_utc_hour
from tillroll.operators.events import conform_events, decode_events
from tillroll.schemas import LANDED_EVENT_COLUMNS


# State partitions of the counting streams: the state is one row per key
# (event type), and rows are combined per task before they reach the state.
COUNT_STATE_PARTITIONS = 8


def counting_session(spark: SparkSession, state_partitions: int = COUNT_STATE_PARTITIONS) -> SparkSession:
    """A session sharing ``spark``'s context with few state partitions.

    A streaming aggregation fixes its number of state partitions from its
    session when it first starts; counts with a handful of keys need few.
    """
    try:
        session = spark.newSession()
    except PySparkException:
        return spark  # sessions cannot be forked from a Spark Connect client
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def landable_events(messages: DataFrame) -> DataFrame:
    """Decoded, conformed messages that satisfy the landing rules."""
    return conform_events(decode_events(messages)).where(F.col("violation").isNull())


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_counts(
    counts: DataFrame, snapshot_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation, writing its full result after each batch."""
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(snapshot_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def event_type_counts_stream(messages: DataFrame) -> DataFrame:
    """Streaming count of landable events per exact event type."""
    return landable_events(messages).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def event_count_stream(messages: DataFrame) -> DataFrame:
    """Streaming count of all landable events."""
    return landable_events(messages).groupBy().agg(F.count(F.lit(1)).alias("count"))


def payments_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk: it remembers every payment."""
    session = counting_session(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return session


def hourly_revenue_stream(messages: DataFrame) -> DataFrame:
    """Streaming number and sum of payments per UTC hour of the payment.

    Rows equal in every event column are deliveries of one payment and count
    once, however late they come; so no watermark ever forgets one.
    """
    paid = landable_events(messages).where(F.upper(strip_text(F.col("event_type"))) == "PAID")
    once = paid.select(*[c for c in LANDED_EVENT_COLUMNS if c != "inserted_at"]).dropDuplicates()
    return once.groupBy(start_of_utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue")
    )


def latest_snapshot(spark: SparkSession, snapshot_path: str, schema: StructType) -> DataFrame:
    """The snapshot written by the latest micro-batch, without its batch id; empty if none had rows."""
    snapshots = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(snapshot_path)
    latest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(latest, "batch_id").drop("batch_id")
