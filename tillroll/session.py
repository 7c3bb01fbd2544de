"""Session settings and the shared storage a job writes to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except PySparkException:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor shares, as named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage checkpoints all go below
    it, never to a machine-local temporary folder.
    """
    context = spark_context(spark)
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or (context.getCheckpointDir() if context else None)
    if not path:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        # A local session runs on one machine, so a private folder is shared
        # by every task; it also becomes the session's checkpoint folder.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def new_stamp() -> str:
    """A unique, time-ordered name for one run's output."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a writing job."""
    return f"{shared_dir(spark)}/tillroll/runs/{label}-{new_stamp()}"


def warehouse_dir(spark: SparkSession) -> str:
    """Where the warehouse namespaces of this library keep their tables."""
    return f"{shared_dir(spark)}/tillroll/warehouse"


def run_together(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs concurrently; re-raise the first failure.

    Jobs that share no data (one per table of a step) are submitted together
    so the scheduler can fill idle executors instead of running the tables
    one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
