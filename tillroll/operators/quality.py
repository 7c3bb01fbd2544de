"""Data checks on the marts: not-null and uniqueness.

A check returns the offending rows; a summary counts them per check.  A
uniqueness failure is a repeated value, counted once however often it
repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillroll.functions.time import format_timestamp_text


@dataclass(frozen=True)
class Check:
    kind: str  # "not_null" or "unique"
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"


# The seven checks declared on the marts, in declaration order.
MART_CHECKS = (
    Check("not_null", "dim_customers", "customer_id"),
    Check("unique", "dim_customers", "customer_id"),
    Check("not_null", "fct_orders", "order_id"),
    Check("unique", "fct_orders", "order_id"),
    Check("not_null", "fct_orders", "customer_id"),
    Check("not_null", "fct_revenue_daily", "day"),
    Check("unique", "fct_revenue_daily", "day"),
)


def _as_text(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, TimestampType):
        return format_timestamp_text(F.col(column))
    return F.col(column).cast("string")


def check_not_null(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row (check_name) per NULL in ``column``."""
    return df.where(F.col(column).isNull()).select(F.lit(name).alias("check_name"))


def check_unique(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(
            F.lit(name).alias("check_name"),
            _as_text(df, column).alias("unique_field"),
            "n_records",
        )
    )


def check_rows(check: Check, table: DataFrame) -> DataFrame:
    """The failing rows of one check."""
    if check.kind == "not_null":
        return check_not_null(table, check.column, check.name)
    return check_unique(table, check.column, check.name)


def failures(check: Check, table: DataFrame) -> DataFrame:
    """One row: check_name and failures, the number of failing rows."""
    return check_rows(check, table).agg(
        F.lit(check.name).alias("check_name"), F.count(F.lit(1)).alias("failures")
    )


def failure_counts(tables: dict[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """(check_name, failures) per check, in the order of ``checks``.

    The not-null checks of one table share a single aggregation (one scan of
    the table for all its columns); each uniqueness check is one grouped
    count with map-side combining.
    """
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        not_null = [c for c in checks if c.table == table and c.kind == "not_null"]
        if not_null:
            wide = tables[table].agg(*[F.count_if(F.col(c.column).isNull()).alias(c.name) for c in not_null])
            rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("failures")) for c in not_null])
            parts.append(wide.select(F.explode(rows).alias("r")).select("r.check_name", "r.failures"))
        parts.extend(failures(c, tables[table]) for c in checks if c.table == table and c.kind == "unique")
    order = F.array_position(F.array(*[F.lit(c.name) for c in checks]), F.col("check_name"))
    return reduce(DataFrame.unionByName, parts).orderBy(order)


def summarize(counts: DataFrame) -> DataFrame:
    """Add the warn and error verdicts to (check_name, failures)."""
    failing = F.col("failures") != 0
    return counts.select(
        "check_name", "failures", failing.alias("should_warn"), failing.alias("should_error")
    )


def check_summary(tables: dict[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """One verdict row per check over the given tables."""
    return summarize(failure_counts(tables, checks))


def all_not_null_rows(tables: dict[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """The failing rows of every not-null check."""
    parts = [check_rows(c, tables[c.table]) for c in checks if c.kind == "not_null"]
    return reduce(DataFrame.unionByName, parts)


def all_unique_rows(tables: dict[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """The failing values of every uniqueness check."""
    parts = [check_rows(c, tables[c.table]) for c in checks if c.kind == "unique"]
    return reduce(DataFrame.unionByName, parts)
