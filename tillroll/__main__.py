"""Command line: run a job of the order flow with spark-submit or python -m.

    python -m tillroll flow     --extracts DIR --lake DIR --warehouse DIR [--store URI]
    python -m tillroll stage    --raw DIR --lake DIR [--store URI]
    python -m tillroll load     --lake DIR --warehouse DIR
    python -m tillroll build    --warehouse DIR
    python -m tillroll pipeline --root DIR --warehouse DIR [--orders N]
    python -m tillroll land     --topic PATH|NAME --checkpoint DIR --warehouse DIR [--kafka SERVERS]
                             [--interval "1 minute"]
    python -m tillroll compact  --warehouse DIR
    python -m tillroll publish  --file PATH --topic PATH
    python -m tillroll close    --topic PATH --root DIR [--through 2026-01-31]
    python -m tillroll report   --warehouse DIR

``--extracts`` is a folder of Parquet extracts (shop_customers, shop_orders,
order_items); ``--raw`` a folder of customers.csv, orders.csv and
order_items.csv.  ``land`` stops once it has caught up; with ``--interval`` it
goes on until it is stopped.  ``publish`` sends a JSON-lines file of order events
to a stored topic.  ``close`` brings the daily revenue stored under ``--root`` up to
date, through the day before the current UTC day unless told otherwise.  Results are printed as rows.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tillroll.jobs import batch
from tillroll.jobs.close import close_revenue
from tillroll.jobs.pipeline import run_pipeline
from tillroll.jobs.publish import publish_event_file
from tillroll.jobs.reports import warehouse_reports
from tillroll.sources.tables import read_extracts
from tillroll.sources.topic import read_topic
from tillroll.streaming import landing
from tillroll.streaming.compaction import compact_landing, landed_files
from tillroll.streaming.subscribe import subscribe_events


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("job", choices=["flow", "stage", "load", "build", "pipeline", "land", "compact", "publish", "close", "report"])
    for flag in ("extracts", "raw", "lake", "store", "warehouse", "root", "topic", "checkpoint", "kafka", "interval", "file"):
        parser.add_argument(f"--{flag}")
    parser.add_argument("--orders", type=int, default=2_000)
    parser.add_argument("--through", type=dt.date.fromisoformat)
    parser.add_argument("--starting", default="earliest", choices=["earliest", "latest"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    warehouse = batch.Warehouse(args.warehouse) if args.warehouse else None
    if args.job == "flow":
        result = batch.run_batch_flow(spark, read_extracts(spark, args.extracts), args.lake, warehouse, args.store)
    elif args.job == "stage":
        result = batch.stage_files(spark, args.raw, args.lake, args.store)
    elif args.job == "load":
        result = batch.load_raw_tables(spark, args.lake, warehouse)
    elif args.job == "build":
        result = batch.build_marts(spark, warehouse)
    elif args.job == "pipeline":
        result = run_pipeline(spark, args.root, warehouse, n_orders=args.orders)
    elif args.job == "report":
        for name, report in warehouse_reports(spark, warehouse, landing.LandingTarget()).items():
            print(name)
            report.show(100, truncate=False)
        return
    elif args.job == "publish":
        publish_event_file(spark, args.file, args.topic)
        result = read_topic(spark, args.topic).groupBy("topic_partition").count()
    elif args.job == "close":
        yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        result = close_revenue(spark, read_topic(spark, args.topic), args.root, args.through or yesterday)
    elif args.job == "compact":
        target = landing.LandingTarget()
        landing.create_landing_tables(spark, target, args.warehouse)
        compact_landing(spark, target, args.warehouse)
        result = landed_files(spark, target)
    else:
        target = landing.LandingTarget()
        landing.create_landing_tables(spark, target, args.warehouse)
        stream = subscribe_events(spark, args.topic, args.starting, args.checkpoint, kafka_servers=args.kafka)
        trigger = {"processingTime": args.interval} if args.interval else None
        landing.land_events(stream, target, args.checkpoint, trigger).awaitTermination()
        result = landing.batch_row_counts(spark, target)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
