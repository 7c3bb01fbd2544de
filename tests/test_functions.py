"""Column functions: text, instants, numbers and rounding."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.functions import (
    cast_money,
    cast_quantity,
    coerce_numeric,
    coerce_timestamp,
    coerce_whole_number,
    format_iso_timestamp,
    line_amount,
    missing_to_null,
    normalize_text,
    shift_timestamp,
    start_of_utc_day,
    strip_text,
    truncate_to_millis,
)
from tillroll.functions.text import MISSING_VALUE_WORDS

UTC = dt.timezone.utc


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="s string"):
    return [r[0] for r in one_column(spark, values, ddl).select(fn(F.col(ddl.split()[0]))).collect()]


def test_missing_words_become_null_only_when_exact(spark):
    values = [*MISSING_VALUE_WORDS, " NA", "na", "value", None]
    out = apply(spark, missing_to_null, values)
    assert out[: len(MISSING_VALUE_WORDS)] == [None] * len(MISSING_VALUE_WORDS)
    assert out[len(MISSING_VALUE_WORDS):] == [" NA", "na", "value", None]


WHITE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=WHITE + "ab\u00e9\u200b", max_size=12), min_size=1, max_size=20))
def test_strip_matches_python_str_strip(spark, values):
    assert apply(spark, strip_text, values) == [v.strip() for v in values]


def test_clean_and_stage_forms(spark):
    df = one_column(spark, ["  Ann@Example.COM \t", " bob ", None])
    out = df.select(
        normalize_text(F.col("s"), "lower", "clean").alias("clean"),
        normalize_text(F.col("s"), "lower", "stage").alias("stage"),
    ).collect()
    assert [r.clean for r in out] == ["ann@example.com", "bob", None]
    assert [r.stage for r in out] == ["  ann@example.com \t", "bob", None]


INSTANTS = [
    ("2025-03-01T10:00:00.123999+00:00", dt.datetime(2025, 3, 1, 10, 0, 0, 123999)),
    ("2025-03-01T23:30:00.000001-02:00", dt.datetime(2025, 3, 2, 1, 30, 0, 1)),
    ("2026-01-01T23:30:00.000000-02:00", dt.datetime(2026, 1, 2, 1, 30)),
    ("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10)),
    ("2025-03-01T10:00Z", dt.datetime(2025, 3, 1, 10)),
    ("2025-03-01", dt.datetime(2025, 3, 1)),
    ("  2025-03-01T10:00:00.5+05:30\n", dt.datetime(2025, 3, 1, 4, 30, 0, 500000)),
    ("2025-03-01T10:00:00.123456789Z", dt.datetime(2025, 3, 1, 10, 0, 0, 123456)),
    ("2025-03-01T10:00:00+23:59", dt.datetime(2025, 2, 28, 10, 1)),
    ("not-a-date", None),
    ("12:30:00", None),
    ("31/02/2025", None),
    ("2025-02-30", None),
    ("2025-13-01T00:00:00Z", None),
    ("2025-03-01T24:00:00Z", None),
    ("2025-03-01T10:00:60Z", None),
    ("2025-03-01T10:00:00+24:00", None),
    ("2025-03-01t10:00:00", None),
    ("NaN", None),
    ("", None),
    (None, None),
]


def test_iso_instants_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, [t for t, _ in INSTANTS]).select(F.unix_micros(coerce_timestamp(F.col("s"))))
        got = [r[0] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    want = [None if w is None else (w - epoch) // dt.timedelta(microseconds=1) for _, w in INSTANTS]
    assert got == want


def test_texts_cast_directly_and_rewritten_ones_give_the_same_instants(spark):
    clocks = ["T23:59:59", " 12:30:00.1234567", "T01:02:03.000001", "T24:00:00", "T12:60:00", "T12:00:60"]
    zones = ["Z", "+05:30", "-17:59", "+18:00", "-18:01", "+23:59", "+24:00", "+05:60"]
    texts = [f"{day}{clock}{zone}" for day in ("2024-02-29", "2023-02-29", "1969-12-31") for clock in clocks for zone in zones]

    def instant(text):
        day, clock, zone = text[:10], text[11:], re.search("Z$|[+-]..:..$", text)[0]
        try:
            start = dt.datetime.fromisoformat(f"{day}T{clock.removesuffix(zone)[:15]}")
        except ValueError:
            return None
        hours, minutes = (0, 0) if zone == "Z" else (int(zone[1:3]), int(zone[4:]))
        if clock.startswith("24") or hours > 23 or minutes > 59:
            return None
        shift = dt.timedelta(hours=hours, minutes=minutes) * (-1 if zone[0] == "-" else 1)
        return (start - shift - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    assert apply(spark, lambda c: F.unix_micros(coerce_timestamp(c)), texts) == [instant(text) for text in texts]


NUMERALS = [
    ("30.00", 30.0), ("1.005", 1.005), ("1e3", 1000.0), (" 12.50 ", 12.5), ("-0.0", -0.0), (".5", 0.5),
    ("5.", 5.0), ("+2", 2.0), ("abc", None), ("1,234.50", None), ("12.5.1", None), ("NaN", None),
    ("Infinity", None), ("inf", None), ("1e999", None), ("", None), ("n/a", None), (None, None),
]


def test_coerce_numeric_with_and_without_default(spark):
    df = one_column(spark, [t for t, _ in NUMERALS])
    out = df.select(coerce_numeric(F.col("s")).alias("n"), coerce_numeric(F.col("s"), 0.0).alias("z")).collect()
    assert [r.n for r in out] == [w for _, w in NUMERALS]
    assert [r.z for r in out] == [0.0 if w is None else w for _, w in NUMERALS]


def test_whole_numbers(spark):
    values = ["2", "2.0", "-1", "0", " 2", "1e1", "3.5", "1d", "two", "x", "1.2.3", "inf", "", None, "1e30"]
    want = [2, 2, -1, 0, 2, 10, None, None, None, None, None, None, None, None, None]
    assert apply(spark, coerce_whole_number, values) == want


def test_cast_money_rounds_half_away_from_shortest_form(spark):
    values = [1.005, 2.675, -1.005, -0.005, 30.0, 0.125, None, 9999999999.994]
    want = ["1.01", "2.68", "-1.01", "-0.01", "30.00", "0.13", None, "9999999999.99"]
    got = apply(spark, cast_money, values, "x double")
    assert got == [None if w is None else Decimal(w) for w in want]


@pytest.mark.parametrize("value", [9999999999.995, 1e12, -1e11])
def test_cast_money_overflow_is_an_error(spark, value):
    with pytest.raises(PySparkException):
        apply(spark, cast_money, [value], "x double")


def test_cast_quantity(spark):
    assert apply(spark, cast_quantity, [3, -1, 0, None], "q bigint") == [3, -1, 0, None]
    with pytest.raises(PySparkException):
        apply(spark, cast_quantity, [2**31], "q bigint")


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=-200000, max_value=2000000), st.sampled_from([100, 1000]), st.integers(-3, 5)),
        min_size=1,
        max_size=200,
    )
)
def test_line_amount_matches_exact_rounding(spark, rows):
    data = [(n / scale, q) for n, scale, q in rows] + [(2.675, 1), (0.125, 1), (0.375, 3), (1.005, 1), (None, 2)]
    df = spark.createDataFrame(data, "p double, q bigint")
    got = [r[0] for r in df.select(line_amount(F.col("p"), F.col("q"))).collect()]
    assert got == [None if p is None else round(p * q, 2) for p, q in data]


def test_instant_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30, 0, 123999),), (None,)], "t timestamp")
    out = df.select(
        format_iso_timestamp(F.col("t")).alias("iso"),
        truncate_to_millis(F.col("t")).alias("ms"),
        start_of_utc_day(F.col("t")).alias("day"),
        shift_timestamp(F.col("t"), days=-60, minutes=-1440).alias("earlier"),
        shift_timestamp(F.col("t"), minutes=240).alias("later"),
    ).collect()
    assert out[0].iso == "2026-01-01T23:30:00.123999+00:00"
    assert out[0].ms == dt.datetime(2026, 1, 1, 23, 30, 0, 123000)
    assert out[0].day == dt.datetime(2026, 1, 1)
    assert out[0].earlier == dt.datetime(2025, 11, 1, 23, 30, 0, 123999)
    assert out[0].later == dt.datetime(2026, 1, 2, 3, 30, 0, 123999)
    assert all(v is None for v in out[1])


def test_iso_text_parses_back_exactly(spark):
    df = spark.range(0, 2000).select(F.timestamp_micros(F.col("id") * 987_654_321_123 + 7).alias("t"))
    back = df.select("t", coerce_timestamp(format_iso_timestamp(F.col("t"))).alias("b"))
    assert back.where(F.col("t") != F.col("b")).count() == 0


def test_cast_timestamp_is_a_no_op_on_instants(spark):
    from tillroll.functions import cast_timestamp

    stamp = dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    df = spark.createDataFrame([(stamp,), (None,)], "t timestamp")
    assert [r[0] for r in df.select(cast_timestamp(F.col("t"))).collect()] == [stamp, None]
