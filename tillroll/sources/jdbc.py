"""An external SQL warehouse over JDBC (for example PostgreSQL).

Needs the database's JDBC driver on the Spark classpath.  Writers cap their
concurrent connections with ``numPartitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str], writers: int = 8) -> None:
    """Replace the rows of ``table`` by truncating it, so dependent views survive."""
    (
        df.write.option("truncate", "true")
        .option("numPartitions", str(writers))
        .jdbc(url, table, mode="overwrite", properties=properties)
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], writers: int = 8) -> None:
    """Append rows by column name; creates the table if it is missing."""
    df.write.option("numPartitions", str(writers)).jdbc(url, table, mode="append", properties=properties)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a schema-qualified table of the external warehouse."""
    return spark.read.jdbc(url, table, properties=properties)
