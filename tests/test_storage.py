"""Stored tables outlive the process, and readers leave shared tables alone."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import pytest

from support import data_dir
from tillroll.functions.json import is_json_object
from tillroll.functions.numeric import coerce_whole_number, line_amount
from tillroll.jobs import batch
from tillroll.operators.generate import generate_order_events
from tillroll.operators.reports import customer_order_history, order_total_mismatch
from tillroll.plans import events, flow, marts
from tillroll.session import run_dir, warehouse_dir
from tillroll.sources import warehouse
from tillroll.sources.jsonl import read_jsonl
from tillroll.sources.tables import read_extracts


def run_job(*args: str) -> str:
    """A job of the command line in a process of its own."""
    done = subprocess.run(
        [sys.executable, "-m", "tillroll", *args], capture_output=True, text=True, timeout=600,
        env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell"},
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_each_job_continues_from_what_earlier_processes_stored(spark):
    work = run_dir(spark, "test-processes")
    root = f"{work}/warehouse"
    batch.stage_raw_extracts(spark, read_extracts(spark, data_dir("sf0.001")), f"{work}/lake").collect()
    run_job("load", "--lake", f"{work}/lake", "--warehouse", root)
    assert "unique_fct_orders_order_id" in run_job("build", "--warehouse", root)
    land = ("land", "--topic", f"{data_dir('sf0.001')}/order_event_log.parquet", "--checkpoint", f"{work}/cp", "--warehouse", root)
    assert run_job(*land) == run_job(*land)  # the second finds the first one's batches and adds none
    report = run_job("report", "--warehouse", root)
    assert "top_customers" in report and "event_type_counts" in report and "PLACED" in report


def test_checks_and_counts_leave_shared_tables_alone(spark):
    tables = data_dir("sf0.001")
    events.land_order_events(spark, tables).count()
    marts.fct_revenue_daily(spark, tables).count()
    names = ("raw.order_events", "mart.fct_revenue_daily", "mart.fct_orders")

    def places():
        return [spark.sql(f"DESCRIBE FORMATTED {n}").where("col_name = 'Location'").first()["data_type"] for n in names]

    before = places()
    for query in (
        marts.check_not_null, marts.check_unique, marts.check_summary, events.event_count, events.event_type_counts,
        events.encode_order_events, events.publish_order_events, events.quarantine_order_events, events.batch_row_counts,
        events.streaming_event_type_counts, events.streaming_event_count,
    ):
        query(spark, tables).collect()
    assert places() == before


def test_a_staging_view_needs_only_its_own_extract(spark):
    folder = f"{run_dir(spark, 'test-one-extract')}"
    spark.read.parquet(f"{data_dir('sf0.001')}/shop_customers.parquet").write.parquet(f"{folder}/shop_customers.parquet")
    assert marts.stg_customers(spark, folder).count() > 0


def test_stored_tables_keep_microseconds(spark):
    marts.fct_orders(spark, data_dir("sf0.001"))
    files = spark.table("mart.fct_orders").inputFiles()
    assert files
    import pyarrow.parquet as pq

    kinds = {str(pq.ParquetFile(f.removeprefix("file://").removeprefix("file:")).schema) for f in files[:1]}
    assert not any("INT96" in kind for kind in kinds)
    assert warehouse_dir(spark) in files[0]


def test_whole_numbers_are_exact(spark):
    values = ["9007199254740993", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "2.0", "3.5", "1e3", "x",
              "2.0000000000000000001", "1e-19", "-0.0", "+1200e-2", "1201e-2", "0e99999999999", "1e99999999999", "1e-99999999999", "-.5e1", "00000000000000000000007.", "1e18", "1e19", " 5 ", "-92233720368547758.08e2"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(coerce_whole_number(F.col("v"))).collect()]
    assert got == [9007199254740993, 9223372036854775807, None, -9223372036854775808, 2, None, 1000, None,
                   None, None, 0, 12, None, 0, None, None, -5, 7, 10**18, None, 5, -9223372036854775808]


def test_large_amounts_round_like_python(spark):
    prices = [547097850.295, 33900000.005, 999999999.995, 123456789.125, 2.675, 0.125]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    assert [r[0] for r in df.select(line_amount(F.col("p"), F.lit(1).cast("long"))).collect()] == [round(p, 2) for p in prices]


def test_only_one_whole_object_is_json(spark, tmp_path):
    # Deliberately malformed values, made up for this test.
    bad = ["{'order_id':'O_1'}", '{"order_id":"O_1"}],[{"order_id":"O_2"}', "[]", '[{"order_id":"O_1"}]', '{"order_id":"O_1"} x', '{"order_id":"O_1"},"b":{}', ""]
    df = spark.createDataFrame([(v.encode(),) for v in [*bad, ' {"order_id":"O_3"} ']], "msg_value binary")
    from tillroll.operators.events import decode_events

    rows = decode_events(df.select(F.lit(0).alias("topic_partition"), F.lit(0).alias("msg_offset"), "msg_value")).collect()
    assert [r["order_id"] for r in rows] == [None] * len(bad) + ["O_3"]
    for i, line in enumerate(bad):
        path = tmp_path / f"{i}.jsonl"
        path.write_text('{"order_id":"O_0"}\n' + line + "\n")
        for read in (DataFrame.collect, DataFrame.count):
            with pytest.raises(Exception, match="not a JSON object"):
                read(read_jsonl(spark, str(path)))
    assert df.where(is_json_object(F.col("msg_value").cast("string"))).count() >= 1


def test_generated_events_do_not_depend_on_the_time_zone(spark):
    orders = spark.sql("SELECT 'O_1' order_id, 'C_1' customer_id, timestamp_seconds(1760000000 + id) order_ts, 'PAID' status, 1.0D order_total FROM range(20)")
    seen, zone = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = generate_order_events(orders, 7).select(F.unix_micros("event_ts").alias("t"), "event_type").collect()
            seen.append(sorted(map(tuple, rows)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1]


def test_reports_on_unknown_customers_and_orders_without_lines(spark):
    fct = spark.sql("""
        SELECT * FROM VALUES
          ('O_1', 'C_1', TIMESTAMP'2026-01-02 03:00:00', 'PAID', 5.00BD, CAST(NULL AS DECIMAL(22,2)), 0L),
          ('O_2', 'C_9', TIMESTAMP'2026-01-02 03:00:00', 'PAID', 7.00BD, 7.00BD, 1L),
          ('O_3', 'C_1', TIMESTAMP'2026-01-03 03:00:00', 'PAID', 0.00BD, CAST(NULL AS DECIMAL(22,2)), 0L)
        AS t(order_id, customer_id, order_ts, status, order_total, items_total, line_count)""")
    customers = spark.createDataFrame([("C_1",), ("C_1",)], "customer_id string")
    history = customer_order_history(fct, customers).collect()
    assert [(r["customer_id"], r["orders"], float(r["revenue"])) for r in history] == [("C_1", 2, 5.0)]
    assert [(r["order_id"], float(r["difference"])) for r in order_total_mismatch(fct).collect()] == [("O_1", 5.0)]


def test_tables_loaded_together_change_together(spark, monkeypatch):
    root = f"{run_dir(spark, 'test-together')}/warehouse"
    warehouse.ensure_namespace(spark, "together", root)
    names = ("together.a", "together.b")

    def load(n):
        warehouse.replace_tables({name: spark.range(n) for name in names}, root)

    def seen():
        return [df.count() for df in warehouse.warehouse_scan(spark, root, *names).values()]

    record, moments = warehouse.record_versions, []

    def observed(*args, **kwargs):
        moments.append(seen())  # both new versions are written, none is in the log
        record(*args, **kwargs)
        moments.append(seen())  # the catalog still points at the old ones

    load(3)
    monkeypatch.setattr(warehouse, "record_versions", observed)
    load(5)
    assert moments == [[3, 3], [5, 5]]


def test_only_old_versions_of_this_run_are_deleted(spark, monkeypatch):
    root = f"{run_dir(spark, 'test-expiry')}/warehouse"
    warehouse.ensure_namespace(spark, "expiry", root)

    def left():
        return sorted((r["version"], spark.read.parquet(r["location"]).count()) for r in warehouse.table_versions(spark, root).collect())

    places = [warehouse.replace_table(spark.range(n), "expiry.t", root) for n in range(1, 6)]
    warehouse.create_view(spark, "expiry.v", "SELECT count(*) AS n FROM expiry.t")
    monkeypatch.setattr(warehouse, "_written", set(places[1:]))  # as if another process had made the first one
    for _ in range(2):
        warehouse.expire_versions(spark, root, ["expiry.t"], 2)
        assert left() == [(1, 1), (4, 4), (5, 5)] and spark.table("expiry.v").first()["n"] == 5
    assert [os.path.exists(p.removeprefix("file:")) for p in places] == [True, False, False, True, True]
    assert warehouse.replace_table(spark.range(6), "expiry.t", root) and left()[-1] == (6, 6)
    with pytest.raises(ValueError):
        warehouse.expire_versions(spark, root, ["expiry.t"], 0)


def test_four_loads_leave_two_versions(spark):
    tables = data_dir("sf0.001")
    rows = {(r["table_name"], r["version"]): r["rows"] for r in flow.expire_table_versions(spark, tables).collect()}
    counts = {name: df.count() for name, df in read_extracts(spark, tables).items()}
    assert rows == {(name, version): n for name, n in counts.items() for version in (3, 4)}
