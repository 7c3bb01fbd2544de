"""Sources and sinks: round trips, replacement and the warehouse catalog."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from support import data_dir, normalized
from tillroll.functions.text import MISSING_VALUE_WORDS
from tillroll.schemas import EVENT_WIRE, RAW_ORDER_COLUMNS, STAGED_ORDERS
from tillroll.session import run_dir
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.jsonl import read_jsonl, write_jsonl
from tillroll.sources.lake import publish_copies, row_counts
from tillroll.sources.parquet import read_parquet, write_parquet_millis
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import create_view, ensure_namespace, replace_table

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_keeps_text_exactly(spark):
    orders = read_table(spark, data_dir("odd"), "shop_orders").select(*RAW_ORDER_COLUMNS)
    # Made-up awkward cells: separators, quotes, line breaks, padding.
    extra = spark.createDataFrame(
        [("O_X1", 'a,"b"', "line\nbreak", "  pad \t", "NA"), ("O_X2", None, "", " ", "1,234.50")],
        ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS),
    )
    source = orders.unionByName(extra)
    path = f"{run_dir(spark, 'test-csv')}/orders.csv"
    write_csv(source, path)
    write_csv(source, path)  # a second write replaces the first
    back = read_csv(spark, path, RAW_ORDER_COLUMNS)
    expected = source.select(
        *[F.when(~F.col(c).isin(*MISSING_VALUE_WORDS), F.col(c)).alias(c) for c in RAW_ORDER_COLUMNS]
    )
    assert normalized(back.collect()) == normalized(expected.collect())


def test_csv_binds_columns_by_header(spark):
    path = f"{run_dir(spark, 'test-csv-order')}/orders.csv"
    df = spark.createDataFrame([("30.0", "O_1", "C_1", "PAID", "2026-01-01")], "order_total string, order_id string, customer_id string, status string, order_ts string")
    write_csv(df, path)
    row = read_csv(spark, path, RAW_ORDER_COLUMNS).first()
    assert (row.order_id, row.order_total) == ("O_1", "30.0")


def test_jsonl_round_trip_and_failfast(spark):
    # Made-up events, one with Unicode text and NULL fields.
    rows = [("2026-01-01T00:00:00.000001+00:00", "O_1", None, "PAID", 1.5, "genérator "), (None, "O_2", "C_2", "x", None, None)]
    df = spark.createDataFrame(rows, EVENT_WIRE)
    path = f"{run_dir(spark, 'test-jsonl')}/events.jsonl"
    write_jsonl(df, path)
    assert normalized(read_jsonl(spark, path).collect()) == normalized(rows)
    lines = spark.read.text(path).collect()
    assert all('"customer_id"' in r.value for r in lines)
    bad = f"{run_dir(spark, 'test-jsonl-bad')}/events.jsonl"
    spark.createDataFrame([('{"order_id": "O_1"}',), ("{not json",)], "value string").write.text(bad)
    with pytest.raises(SPARK_ERRORS):
        read_jsonl(spark, bad).collect()
    with pytest.raises(SPARK_ERRORS):
        read_jsonl(spark, f"{bad}-missing").collect()


def test_parquet_millis_and_declared_schema(spark):
    df = spark.createDataFrame(
        [("O_1", None, dt.datetime(2025, 3, 1, 10, 0, 0, 123999), None, 1.0)], STAGED_ORDERS
    )
    path = f"{run_dir(spark, 'test-parquet')}/orders.parquet"
    write_parquet_millis(df, path)
    declared = STAGED_ORDERS.fieldNames() + ["note"]
    back = read_parquet(spark, path, spark.createDataFrame([], STAGED_ORDERS).withColumn("note", F.lit(None).cast("string")).schema)
    row = back.first()
    assert row.order_ts == dt.datetime(2025, 3, 1, 10, 0, 0, 123000)
    assert row.note is None and row.customer_id is None and back.columns == declared
    meta = spark.read.parquet(path).schema["order_ts"]
    assert meta.dataType.typeName() == "timestamp"


def test_publishing_twice_keeps_one_copy(spark):
    store = run_dir(spark, "test-store")
    tables = {"orders": spark.range(5).withColumnRenamed("id", "n")}
    publish_copies(tables, store)
    paths = publish_copies(tables, store)
    assert paths["orders"].endswith("/stage/orders.parquet")
    assert [tuple(r) for r in row_counts(spark, paths).collect()] == [("orders", 5)]


def test_replacing_a_table_keeps_views_and_survives_a_failed_build(spark):
    root = run_dir(spark, "test-warehouse")
    ensure_namespace(spark, "io_test", root)
    replace_table(spark.range(3).withColumnRenamed("id", "n"), "io_test.numbers", root)
    create_view(spark, "io_test.doubled", "SELECT n * 2 AS m FROM io_test.numbers")
    replace_table(spark.range(10, 12).withColumnRenamed("id", "n"), "io_test.numbers", root)
    assert sorted(r.m for r in spark.table("io_test.doubled").collect()) == [20, 22]
    failing = spark.range(3).select(F.raise_error(F.lit("boom")).cast("long").alias("n"))
    with pytest.raises(SPARK_ERRORS):
        replace_table(failing, "io_test.numbers", root)
    assert sorted(r.n for r in spark.table("io_test.numbers").collect()) == [10, 11]


def test_concurrent_millisecond_writes_restore_the_session(spark):
    from tillroll.session import run_together

    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 10, 0, 0, 123999),)], "t timestamp")
    root = run_dir(spark, "test-parquet-concurrent")
    run_together({str(i): (lambda i=i: write_parquet_millis(df, f"{root}/{i}")) for i in range(6)})
    assert spark.conf.get(key, None) == before
    assert spark.read.parquet(f"{root}/3").first().t == dt.datetime(2025, 3, 1, 10, 0, 0, 123000)


def test_spread_only_splits_inputs_with_too_few_tasks(spark):
    from tillroll.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, "id").rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(wide, "id") is wide


def test_large_files_with_quoted_line_breaks_are_read_in_parallel(spark, tmp_path):
    """Rows equal those of one task per file, wherever the parts of a file start."""
    rng = random.Random(3)
    cells = ["plain", 'say "hi"', "two\nlines", "a,b", "", "NA", " x ", '"\n"', "é\r\nü", "tail\n", "\nhead", "x" * 300]
    rows = [(f"O_{i}", *(rng.choice(cells) for _ in range(3)), "long\n" * 400 if i % 97 == 5 else "1.5") for i in range(1500)]
    folder = tmp_path / "orders.csv"
    folder.mkdir()
    for k in range(2):
        with open(folder / f"{k}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator="\n" if k else "\r\n")
            writer.writerow(RAW_ORDER_COLUMNS)
            writer.writerows(rows[k::2])
    expected = spark.read.options(header=True, multiLine=True, escape='"').csv(str(folder)).count()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for parts in ("1000", "7777", "40000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", parts)
            back = read_csv(spark, str(folder), RAW_ORDER_COLUMNS)
            assert back.rdd.getNumPartitions() > 2
            assert normalized(back.collect()) == normalized([tuple(None if c in ("", "NA") else c for c in row) for row in rows])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert expected == len(rows)
