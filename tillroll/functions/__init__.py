"""Column expressions shared by the table operators.

Each function maps ``Column -> Column`` with built-in Spark expressions only,
so everything stays inside whole-stage code generation.
"""

from tillroll.functions.numeric import (
    cast_money,
    cast_quantity,
    coerce_numeric,
    coerce_whole_number,
    line_amount,
    round_half_even_cents,
)
from tillroll.functions.text import missing_to_null, normalize_text, strip_text, trim_spaces
from tillroll.functions.time import (
    cast_timestamp,
    coerce_timestamp,
    format_iso_timestamp,
    format_timestamp_text,
    shift_timestamp,
    start_of_utc_day,
    truncate_timestamp,
    truncate_to_millis,
)

__all__ = [
    "cast_money",
    "cast_quantity",
    "cast_timestamp",
    "coerce_numeric",
    "coerce_timestamp",
    "coerce_whole_number",
    "format_iso_timestamp",
    "format_timestamp_text",
    "line_amount",
    "missing_to_null",
    "normalize_text",
    "round_half_even_cents",
    "shift_timestamp",
    "start_of_utc_day",
    "strip_text",
    "trim_spaces",
    "truncate_timestamp",
    "truncate_to_millis",
]
