"""Batch jobs of the order flow: stage, load, build, and the whole flow."""

from tillroll.jobs.batch import (
    STAGED_NAMES,
    Warehouse,
    build_marts,
    load_raw_tables,
    row_counts,
    run_batch_flow,
    stage_files,
    stage_raw_extracts,
    staged_path,
)

__all__ = [
    "STAGED_NAMES",
    "Warehouse",
    "build_marts",
    "load_raw_tables",
    "row_counts",
    "run_batch_flow",
    "stage_files",
    "stage_raw_extracts",
    "staged_path",
]
