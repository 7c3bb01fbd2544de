"""The command line runs the batch flow and event landing."""

from __future__ import annotations

from support import data_dir
from tillroll.__main__ import main
from tillroll.jobs.close import revenue_changes
from tillroll.session import run_dir


def test_flow_and_land_from_the_command_line(spark, capsys):
    work = run_dir(spark, "test-cli")
    main(["flow", "--extracts", data_dir("sf0.001"), "--lake", f"{work}/lake", "--warehouse", f"{work}/warehouse"])
    out = capsys.readouterr().out
    assert "unique_fct_orders_order_id" in out and "skipped" in out
    main([
        "land", "--topic", f"{data_dir('sf0.001')}/order_event_log.parquet",
        "--checkpoint", f"{work}/checkpoint", "--warehouse", f"{work}/warehouse",
    ])
    assert "batch_id" in capsys.readouterr().out


def test_close_from_the_command_line(spark, capsys):
    root = run_dir(spark, "test-cli-close")
    topic = f"{data_dir('sf0.001')}/order_event_log.parquet"
    for through in ("2026-01-31", "2026-02-28"):
        main(["close", "--topic", topic, "--root", root, "--through", through])
        assert "revenue_after" in capsys.readouterr().out
    assert {r.run_day.month for r in revenue_changes(spark, root).collect()} >= {1, 2}
