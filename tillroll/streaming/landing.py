"""Landing order events from a topic into the warehouse, exactly once.

Each micro-batch is decoded and conformed once, then written to three
tables, each partitioned by micro-batch id:

* the landing table (valid events),
* the quarantine (violating messages with partition, offset and violation),
* a batch log (messages read per micro-batch).

Every write replaces its own ``batch_id`` partition, so a micro-batch that
is replayed after a failure rewrites the same rows instead of adding them
again.  Together with the checkpoint this lands each message exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.events import conform_events, decode_events
from tillroll.schemas import LANDED_EVENT_COLUMNS, QUARANTINE_COLUMNS
from tillroll.sources.tables import spread
from tillroll.sources.warehouse import current_versions, ensure_namespace, record_versions

LANDED_DDL = (
    "event_ts TIMESTAMP, order_id STRING, event_type STRING, amount DECIMAL(12,2), "
    "customer_id STRING, source STRING, inserted_at TIMESTAMP, batch_id BIGINT"
)
QUARANTINE_DDL = "topic_partition INT, msg_offset BIGINT, msg_value BINARY, violation STRING, batch_id BIGINT"
BATCH_LOG_DDL = "rows BIGINT, batch_id BIGINT"


@dataclass(frozen=True)
class LandingTarget:
    """The landing table and its two side tables in a warehouse namespace."""

    namespace: str = "raw"
    table: str = "order_events"

    @property
    def landed(self) -> str:
        return f"{self.namespace}.{self.table}"

    @property
    def quarantine(self) -> str:
        return f"{self.namespace}.{self.table}_quarantine"

    @property
    def batch_log(self) -> str:
        return f"{self.namespace}.{self.table}_batches"


def create_landing_tables(spark: SparkSession, target: LandingTarget, root: str, replace: bool = False) -> None:
    """Create the three tables under ``root`` (re-created empty with ``replace``).

    Tables that an earlier process left under ``root`` are continued.  Replacing
    only drops the catalog entries; earlier data folders stay.
    """
    ensure_namespace(spark, target.namespace, root)
    tables = {target.landed: LANDED_DDL, target.quarantine: QUARANTINE_DDL, target.batch_log: BATCH_LOG_DDL}
    known = {} if replace else current_versions(spark, root, *tables)
    fresh = {name: f"{root}/{name.replace('.', '/')}/{uuid.uuid4().hex}" for name in tables if name not in known}
    if fresh:
        record_versions(spark, root, fresh)
    if replace:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    found = [name for name in known if not spark.catalog.tableExists(name)]
    for name, location in {**known, **fresh}.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({tables[name]}) USING parquet PARTITIONED BY (batch_id) LOCATION '{location}'"
        )
    for name in found:  # batches that earlier processes landed
        spark.sql(f"MSCK REPAIR TABLE {name}")


def bind_checkpoint(spark: SparkSession, checkpoint: str, target: LandingTarget) -> None:
    """Record which landing table a checkpoint belongs to; refuse another one."""
    marker = f"{checkpoint.rstrip('/')}/_target"
    try:
        owner = spark.read.json(marker).first()["table"]
    except AnalysisException:
        spark.createDataFrame([(target.landed,)], "table string").coalesce(1).write.json(marker)
        return
    if owner != target.landed:
        raise ValueError(f"checkpoint {checkpoint} belongs to {owner}, not {target.landed}")


def landed_partitions(spark: SparkSession, target: LandingTarget) -> list[int]:
    """The partitions of the landing table: micro-batches, and a negative one for merged batches."""
    return [int(r["partition"].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {target.landed}").collect()]


def merged_through(spark: SparkSession, target: LandingTarget) -> int:
    """The newest micro-batch that compaction has merged, or -1."""
    return -min([0, *landed_partitions(spark, target)]) - 1


def conform_messages(messages: DataFrame) -> DataFrame:
    """Conformed events; only those with a violation keep their message, so the others take far less memory."""
    conformed = conform_events(decode_events(messages, keep=("msg_value",)), keep=("msg_value",))
    return conformed.withColumn("msg_value", F.when(F.col("violation").isNotNull(), F.col("msg_value")))


def write_batch(batch: DataFrame, batch_id: int, target: LandingTarget, merged: int = -1) -> int:
    """Land one micro-batch; returns the number of messages it read.

    A batch up to number ``merged`` is in the landing table already.
    """
    session = batch.sparkSession  # of this stream alone
    session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    batch = spread(batch, "topic_partition", "msg_offset", always=True)
    conformed = conform_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    tag = uuid.uuid4().hex
    try:
        observation = Observation(f"landing_{tag}")
        conformed.observe(observation, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(f"landing_{tag}")
        conformed.createOrReplaceTempView(f"conformed_{tag}")
        landed_cols = ", ".join(c if c != "inserted_at" else "current_timestamp() AS inserted_at" for c in LANDED_EVENT_COLUMNS)
        if batch_id > merged:
            session.sql(
                f"INSERT OVERWRITE {target.landed} PARTITION (batch_id = {batch_id}) "
                f"SELECT {landed_cols} FROM landing_{tag} WHERE violation IS NULL"
            )
            rows = observation.get["rows"]
        else:
            rows = conformed.count()
        session.sql(
            f"INSERT OVERWRITE {target.quarantine} PARTITION (batch_id = {batch_id}) "
            f"SELECT {', '.join(QUARANTINE_COLUMNS)} FROM conformed_{tag} WHERE violation IS NOT NULL"
        )
        session.sql(f"INSERT OVERWRITE {target.batch_log} PARTITION (batch_id = {batch_id}) SELECT {int(rows)}L AS rows")
        return rows
    finally:
        session.catalog.dropTempView(f"landing_{tag}")
        session.catalog.dropTempView(f"conformed_{tag}")
        conformed.unpersist()


def land_events(
    messages: DataFrame,
    target: LandingTarget,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a stream of topic messages into ``target``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default:
    ``availableNow``, which processes what has arrived and stops); with a
    ``processingTime`` landing goes on, once an interval, until it is stopped.
    """
    spark = messages.sparkSession
    bind_checkpoint(spark, checkpoint, target)
    merged = merged_through(spark, target)
    return (
        messages.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, target, merged))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _current(spark: SparkSession, name: str) -> DataFrame:
    # The stream writes from its own session; drop this session's cached
    # file listing so rewritten batch partitions are read as they are now.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def landed_events(spark: SparkSession, target: LandingTarget) -> DataFrame:
    """The landing table without its batch partition column."""
    return _current(spark, target.landed).select(*LANDED_EVENT_COLUMNS)


def quarantined_messages(spark: SparkSession, target: LandingTarget) -> DataFrame:
    """The quarantined messages."""
    return _current(spark, target.quarantine).select(*QUARANTINE_COLUMNS)


def batch_row_counts(spark: SparkSession, target: LandingTarget) -> DataFrame:
    """(batch_id, rows) per completed micro-batch."""
    return _current(spark, target.batch_log).select("batch_id", "rows").orderBy("batch_id")
