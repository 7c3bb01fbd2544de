"""Cleaning of the raw extracts.

Every row is kept, repeats included; a bad value becomes NULL (or, for the
order total, zero) instead of failing the job or dropping the row.  Columns
are bound by name, so the column order of the extract does not matter.

Each operator runs two projections: the first maps missing-value words to
NULL and strips each text cell once; the second parses the tidy text.
Catalyst keeps the stages apart because the tidy text is used several
times, so no cell is stripped or matched more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import coerce_numeric, coerce_whole_number
from tillroll.functions.text import missing_to_null, strip_text
from tillroll.functions.time import coerce_timestamp, truncate_to_millis


def _tidy(raw: DataFrame, as_read: tuple[str, ...], stripped: tuple[str, ...]) -> DataFrame:
    """Missing-value words to NULL everywhere; strip the ``stripped`` columns."""
    return raw.select(
        *[missing_to_null(F.col(c)).alias(c) for c in as_read],
        *[strip_text(missing_to_null(F.col(c))).alias(c) for c in stripped],
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers: stripped lower-case email, upper-case state, UTC sign-up time.

    ``created_at`` is parsed as ISO-8601 and truncated to the millisecond;
    anything unparseable becomes NULL.
    """
    tidy = _tidy(raw, ("customer_id",), ("email", "state", "created_at"))
    return tidy.select(
        "customer_id",
        F.lower("email").alias("email"),
        F.upper("state").alias("state"),
        truncate_to_millis(coerce_timestamp(F.col("created_at"))).alias("created_at"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders: UTC order time, upper-case status, total defaulting to 0.0."""
    tidy = _tidy(raw, ("order_id", "customer_id"), ("order_ts", "status", "order_total"))
    return tidy.select(
        "order_id",
        "customer_id",
        truncate_to_millis(coerce_timestamp(F.col("order_ts"))).alias("order_ts"),
        F.upper("status").alias("status"),
        coerce_numeric(F.col("order_total"), default=0.0).alias("order_total"),
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: numbers coerced with no default; text left as read."""
    tidy = _tidy(raw, ("order_id", "product_id", "category"), ("unit_price", "quantity", "line_amount"))
    return tidy.select(
        "order_id",
        "product_id",
        "category",
        coerce_numeric(F.col("unit_price")).alias("unit_price"),
        coerce_whole_number(F.col("quantity")).alias("quantity"),
        coerce_numeric(F.col("line_amount")).alias("line_amount"),
    )
