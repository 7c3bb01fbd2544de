"""Merging the many small files that event landing leaves.

Landing writes one partition per micro-batch.  Compaction writes all of them
again as a new version of the table, in which each file holds events of one UTC
day, and then points the table at it.  The old files stay, so readers that have
started finish, and a run that stops halfway changes nothing.

The merged rows lie in one partition whose negative number names the newest
micro-batch in it.  Landing reads that number, so a batch that is replayed after
it was merged doesn't land again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import start_of_utc_day
from tillroll.session import new_stamp
from tillroll.sources.parquet import write_parquet
from tillroll.sources.warehouse import record_versions
from tillroll.streaming.landing import LandingTarget, create_landing_tables, landed_partitions, merged_through

ROWS_PER_FILE = 1_000_000


def compact_landing(spark: SparkSession, target: LandingTarget, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the landed micro-batches into at most one file per day and started ``rows_per_file`` rows.

    Run it while landing is stopped.  It refuses a table whose last micro-batch
    was cut short; landing finishes that batch when it starts again.
    """
    batches = [b for b in landed_partitions(spark, target) if b >= 0]
    if not batches:
        return
    spark.catalog.refreshTable(target.batch_log)
    logged = spark.table(target.batch_log).where(F.col("batch_id") == max(batches))
    if logged.isEmpty():
        raise RuntimeError(f"micro-batch {max(batches)} of {target.landed} is unfinished; start landing again first")
    spark.catalog.refreshTable(target.landed)
    landed = spark.table(target.landed).drop("batch_id")
    day = F.unix_micros(start_of_utc_day(F.col("event_ts")))
    files, plan = 0, []
    for row in landed.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect():  # one row a day
        plan.append((row["day"], files, math.ceil(row["n"] / rows_per_file)))
        files += plan[-1][-1]
    days = spark.createDataFrame(plan, "_day long, _first int, _files int")
    file = F.col("_first") + F.pmod(F.xxhash64(*landed.columns), F.col("_files"))
    merged = landed.join(days, day == F.col("_day")).repartitionById(max(files, 1), file.cast("int")).select(*landed.columns)
    location = f"{root}/{target.landed.replace('.', '/')}/{new_stamp()}"
    newest = max(*batches, merged_through(spark, target))
    write_parquet(merged, f"{location}/batch_id={-newest - 1}")
    record_versions(spark, root, {target.landed: location})
    spark.sql(f"DROP TABLE {target.landed}")
    create_landing_tables(spark, target, root)


def landed_files(spark: SparkSession, target: LandingTarget) -> DataFrame:
    """(event_day, rows, files) per UTC day of the landing table."""
    spark.catalog.refreshTable(target.landed)
    return (
        spark.table(target.landed)
        .select(start_of_utc_day(F.col("event_ts")).alias("event_day"), F.col("_metadata.file_path").alias("file"))
        .groupBy("event_day", "file").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("event_day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    )
