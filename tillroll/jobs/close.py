"""The nightly close: stored daily revenue, brought up to date from newly arrived events.

Every close writes the payments it took in and the revenue it changed to a new
folder, and only then enters the folder in the store's list.  A close that
stops halfway is in no list, so it can simply be run again.  One close may run
at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY_SUM_TYPE
from tillroll.functions.text import strip_text
from tillroll.functions.time import day_start, start_of_utc_day, utc_date
from tillroll.operators.events import conform_events, decode_events
from tillroll.schemas import LANDED_EVENT_COLUMNS
from tillroll.session import new_stamp

# Messages equal in all of these are deliveries of one payment.
PAYMENT = [c for c in LANDED_EVENT_COLUMNS if c != "inserted_at"]
CLOSES = "through date, folder string"
CHANGES = "run_day timestamp, event_day timestamp, payments bigint, revenue_before decimal(22,2), revenue_after decimal(22,2)"


def _closes(spark: SparkSession, root: str) -> list:
    """One row per close so far: the last day it took in, and its folder."""
    try:
        return spark.read.schema(CLOSES).json(f"{root}/closes").orderBy("through").collect()
    except AnalysisException:  # nothing has been closed yet
        return []


def revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each run day changed: payments added per event day, and the day's revenue before and after."""
    folders = [f"{close['folder']}/revenue" for close in _closes(spark, root)]
    return spark.read.schema(CHANGES).parquet(*folders) if folders else spark.createDataFrame([], CHANGES)


def arrived_payments(messages: DataFrame) -> DataFrame:
    """Each payment once, with its event day and the day on which its first copy arrived."""
    keep = ("broker_ts",)
    events = conform_events(decode_events(messages, keep=keep), keep=keep)
    paid = events.where(F.col("violation").isNull() & (F.upper(strip_text(F.col("event_type"))) == "PAID"))
    first = paid.groupBy(*PAYMENT).agg(start_of_utc_day(F.min("broker_ts")).alias("run_day"))
    return first.withColumn("event_day", start_of_utc_day(F.col("event_ts")))


def close_revenue(spark: SparkSession, log: DataFrame, root: str, through: dt.date | None = None) -> DataFrame:
    """Take in the messages that arrived since the last close, up to and with the UTC day ``through``.

    By default that is the day of the newest message; name the day before while
    messages still arrive.  Days closed before are never taken in again, so
    repeating a close changes nothing, and closing several days at once gives the same
    rows as closing them one by one.  Returns all changes stored under ``root``.
    """
    done = _closes(spark, root)
    next_day = dt.timedelta(days=1)
    new = log.where(F.col("broker_ts") >= day_start(done[-1]["through"] + next_day)) if done else log
    if through is not None:
        new = new.where(F.col("broker_ts") < day_start(through + next_day))
    last = new.agg(utc_date(F.max("broker_ts")).alias("day")).first()["day"]
    if last is None:
        return revenue_changes(spark, root)
    folder = f"{root}/{new_stamp()}"
    payments = arrived_payments(new)
    if done:
        payments = _not_taken_in(spark, payments.checkpoint(), [f"{close['folder']}/payments" for close in done])
    # In order of event time, so that later closes read only the days they need.
    payments.repartitionByRange("event_ts").sortWithinPartitions("event_ts").write.parquet(f"{folder}/payments")
    added = spark.read.parquet(f"{folder}/payments")
    _changes(added, revenue_changes(spark, root)).write.parquet(f"{folder}/revenue")
    spark.createDataFrame([(last, folder)], CLOSES).coalesce(1).write.mode("append").json(f"{root}/closes")
    return revenue_changes(spark, root)


def _not_taken_in(spark: SparkSession, payments: DataFrame, folders: list[str]) -> DataFrame:
    """The payments that no earlier close has; it reads only the event days in question."""
    day = utc_date(F.col("event_ts"))
    first, last = payments.agg(F.min(day), F.max(day)).first()
    earlier = spark.read.schema(payments.schema).parquet(*folders)
    if first is not None:
        earlier = earlier.where(
            (F.col("event_ts") >= day_start(first))
            & (F.col("event_ts") < day_start(last + dt.timedelta(days=1)))
        )
    earlier = earlier.select(*PAYMENT).alias("old")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in PAYMENT])
    return payments.alias("new").join(earlier, same, "left_anti")


def _changes(added: DataFrame, stored: DataFrame) -> DataFrame:
    changed = added.groupBy("run_day", "event_day").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    before = stored.groupBy("event_day").agg(F.max_by("revenue_after", "run_day").alias("amount"))
    rows = changed.unionByName(before, allowMissingColumns=True)
    # One row per run day that touched the event day, so this window stays small.
    runs = Window.partitionBy("event_day").orderBy(F.asc_nulls_first("run_day"))
    total = F.sum("amount")
    return rows.select(
        "run_day", "event_day", "payments",
        total.over(runs.rowsBetween(Window.unboundedPreceding, -1)).cast(MONEY_SUM_TYPE).alias("revenue_before"),
        total.over(runs.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM_TYPE).alias("revenue_after"),
    ).where(F.col("run_day").isNotNull())
