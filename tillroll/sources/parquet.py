"""Parquet lake tables with millisecond instants and declared read schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tillroll.functions.time import truncate_to_millis

_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
# Settings of the caller's session that also hold while its rows are written.
_KEPT_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.ansi.enabled")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", timestamps: str = "TIMESTAMP_MICROS") -> None:
    """Write Parquet with instants stored as ``timestamps``.

    The writer takes that type from its session, so the rows are written from a
    session of their own, and concurrent writes of the caller's keep theirs.
    """
    spark, view = df.sparkSession, f"written_{uuid.uuid4().hex}"
    writer = spark.newSession()
    for key in _KEPT_SETTINGS:
        writer.conf.set(key, spark.conf.get(key))
    writer.conf.set(_TIMESTAMP_TYPE, timestamps)
    df.createGlobalTempView(view)
    try:
        writer.table(f"global_temp.{view}").write.mode(mode).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_parquet_millis(df: DataFrame, path: str) -> None:
    """Write Parquet at ``path`` (replacing it) with instants stored in milliseconds.

    Instants are first truncated toward the past, so storage never rounds.
    """
    columns = [
        truncate_to_millis(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    write_parquet(df.select(*columns), path, "overwrite", "TIMESTAMP_MILLIS")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns the files lack read as NULL."""
    return spark.read.schema(schema).parquet(path)
