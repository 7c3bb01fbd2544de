"""Publishing a file of order events to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.json import json_objects
from tillroll.sources.topic import publish_messages


def event_file_messages(spark: SparkSession, path: str) -> DataFrame:
    """One message per line of a JSON-lines file, keyed by order id, with the line's place in the file.

    The value is the line as it stands.  A missing file fails at once; a line
    that isn't one JSON object, or that has no order id, fails the read.
    """
    line = F.col("value")
    order_id = F.get(json_objects(line, StructType([StructField("order_id", StringType())])), F.lit(0))["order_id"]
    key = F.coalesce(order_id, F.raise_error(F.concat(F.lit("not an event with an order id: "), F.substring(line, 1, 200))))
    return spark.read.text(path).select(
        key.cast("binary").alias("msg_key"), line.cast("binary").alias("msg_value"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )


def publish_event_file(spark: SparkSession, path: str, topic: str, partitions: int = 8) -> None:
    """Append the events of a JSON-lines file to a stored topic; events of one order keep their order."""
    publish_messages(event_file_messages(spark, path), topic, partitions, order=("file", "block", "line"))
