"""The batch flow: staging, loading, building with the check gate."""

from __future__ import annotations

from support import data_dir, normalized
from tillroll.jobs import batch
from tillroll.session import run_dir
from tillroll.sources.tables import read_extracts


def test_flow_gates_the_daily_mart_and_repeats_identically(spark):
    work = run_dir(spark, "test-flow")
    warehouse = batch.Warehouse(f"{work}/warehouse", raw="flow_raw", mart="flow_mart")
    extracts = read_extracts(spark, data_dir("sf0.001"))
    lake, store = f"{work}/lake", f"{work}/store"
    first = {r.check_name: (r.status, r.failures) for r in batch.run_batch_flow(spark, extracts, lake, warehouse, store).collect()}
    # Repeated order ids in the extract fail the fct_orders uniqueness check.
    assert first["unique_fct_orders_order_id"][0] == "fail"
    assert first["not_null_fct_revenue_daily_day"] == ("skipped", None)
    assert first["unique_fct_revenue_daily_day"] == ("skipped", None)
    assert not spark.catalog.tableExists("flow_mart.fct_revenue_daily")
    tables = ("flow_raw.customers", "flow_raw.orders", "flow_raw.order_items", "flow_mart.fct_orders", "flow_mart.dim_customers")
    before = {t: normalized(spark.table(t).collect()) for t in tables}
    second = {r.check_name: (r.status, r.failures) for r in batch.run_batch_flow(spark, extracts, lake, warehouse, store).collect()}
    assert second == first
    assert {t: normalized(spark.table(t).collect()) for t in tables} == before
    staged = {r.table_name: r.rows for r in batch.row_counts(spark, {n: batch.staged_path(lake, n) for n in batch.STAGED_NAMES}).collect()}
    assert staged == {n: extracts[n].count() for n in batch.STAGED_NAMES}


def test_daily_mart_is_built_when_orders_are_unique(spark):
    work = run_dir(spark, "test-flow-clean")
    warehouse = batch.Warehouse(f"{work}/warehouse", raw="clean_raw", mart="clean_mart")
    extracts = read_extracts(spark, data_dir("sf0.001"))
    extracts["orders"] = extracts["orders"].dropDuplicates(["order_id"])
    result = {r.check_name: r.status for r in batch.run_batch_flow(spark, extracts, f"{work}/lake", warehouse).collect()}
    assert result["unique_fct_orders_order_id"] == "pass"
    assert result["unique_fct_revenue_daily_day"] == "pass"
    assert spark.catalog.tableExists("clean_mart.fct_revenue_daily")
    views = {t.name for t in spark.catalog.listTables("clean_raw")}
    assert {"stg_customers", "stg_orders", "stg_order_items"} <= views


def test_pipeline_generates_and_builds(spark):
    from tillroll.jobs.pipeline import run_pipeline

    work = run_dir(spark, "test-pipeline")
    warehouse = batch.Warehouse(f"{work}/warehouse", raw="pipe_raw", mart="pipe_mart")
    result = {r.check_name: r.status for r in run_pipeline(spark, work, warehouse, 60, 20, 120).collect()}
    # Generated orders have unique ids, so every check passes and the daily mart is built.
    assert set(result.values()) == {"pass"}
    assert spark.table("pipe_mart.fct_orders").count() == 120
    assert spark.table("pipe_mart.fct_revenue_daily").count() > 0


def test_a_failing_gate_keeps_the_previous_daily_mart(spark):
    work = run_dir(spark, "test-flow-gate")
    warehouse = batch.Warehouse(f"{work}/warehouse", raw="gate_raw", mart="gate_mart")
    extracts = read_extracts(spark, data_dir("sf0.001"))
    unique = dict(extracts, orders=extracts["orders"].dropDuplicates(["order_id"]))
    batch.run_batch_flow(spark, unique, f"{work}/lake", warehouse).collect()
    before = normalized(spark.table("gate_mart.fct_revenue_daily").collect())
    result = {r.check_name: r.status for r in batch.run_batch_flow(spark, extracts, f"{work}/lake", warehouse).collect()}
    assert result["unique_fct_orders_order_id"] == "fail"
    assert result["unique_fct_revenue_daily_day"] == "skipped"
    assert normalized(spark.table("gate_mart.fct_revenue_daily").collect()) == before


def test_reports_read_the_stored_warehouse(spark):
    from tillroll.jobs.reports import warehouse_reports
    from tillroll.operators import cleaning, marts, reports, staging

    work = run_dir(spark, "test-reports")
    warehouse = batch.Warehouse(f"{work}/warehouse", raw="rep_raw", mart="rep_mart")
    extracts = read_extracts(spark, data_dir("sf0.001"))
    orders = extracts["orders"]
    once = orders.groupBy("order_id").count().where("count = 1").select("order_id")
    extracts["orders"] = orders.join(once, "order_id", "left_semi")
    batch.run_batch_flow(spark, extracts, f"{work}/lake", warehouse).collect()
    got = warehouse_reports(spark, warehouse)
    assert set(got) == {"top_customers", "recent_daily_revenue"}
    fct = marts.fct_orders(
        staging.stg_orders(cleaning.clean_orders(extracts["orders"])),
        staging.stg_order_items(cleaning.clean_order_items(extracts["order_items"])),
    )
    dim = marts.dim_customers(staging.stg_customers(cleaning.clean_customers(extracts["customers"])))
    want = reports.top_customers(reports.customer_revenue(fct, dim))
    assert [tuple(r) for r in got["top_customers"].collect()] == [tuple(r) for r in want.collect()]
    assert len(got["recent_daily_revenue"].collect()) == 14
