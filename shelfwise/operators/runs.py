"""Scan runs: which runs are complete, the latest one and its predecessor.

``scan_runs`` is a control table with one row per run, so the run ids it
yields are few; they are resolved to literals so that ``run_id`` filters reach
the Parquet scan (row-group skipping, partition pruning on a run-partitioned
layout) instead of becoming a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"


def completed_runs(scan_runs: DataFrame) -> DataFrame:
    """Distinct run ids whose status is completed."""
    return scan_runs.where(F.col("status") == COMPLETED).select("run_id").distinct()


def completed_run_ids(scan_runs: DataFrame) -> list[int]:
    """Completed run ids in ascending order."""
    rows = completed_runs(scan_runs).orderBy("run_id").collect()
    return [r.run_id for r in rows]


def latest_completed_run(scan_runs: DataFrame) -> int | None:
    row = scan_runs.where(F.col("status") == COMPLETED).agg(F.max("run_id").alias("r")).first()
    return None if row is None else row.r


def previous_completed_run(scan_runs: DataFrame, run_id: int) -> int | None:
    """The greatest completed run before ``run_id``."""
    row = (scan_runs.where((F.col("status") == COMPLETED) & (F.col("run_id") < F.lit(run_id)))
           .agg(F.max("run_id").alias("r")).first())
    return None if row is None else row.r


def run_status(scan_runs: DataFrame, run_id: int) -> str | None:
    row = scan_runs.where(F.col("run_id") == F.lit(run_id)).select("status").first()
    return None if row is None else row.status


def rows_of_run(df: DataFrame, run_id: int | None) -> DataFrame:
    """Rows of one run (none when ``run_id`` is None)."""
    if run_id is None:
        return df.where(F.lit(False))
    return df.where(F.col("run_id") == F.lit(run_id))


def rows_of_runs(df: DataFrame, scan_runs: DataFrame, run_ids: list[int] | None = None) -> DataFrame:
    """Rows of the given runs (default: all completed runs)."""
    ids = completed_run_ids(scan_runs) if run_ids is None else run_ids
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col("run_id").isin(ids))


def run_sequence(scan_runs: DataFrame) -> DataFrame:
    """Completed runs with their rank and the completed run before each.

    Columns: ``run_id``, ``run_no`` (1-based), ``prev_run_id`` (null first).
    Tiny: one row per run.
    """
    from pyspark.sql import Window
    w = Window.orderBy("run_id")
    return (completed_runs(scan_runs)
            .withColumn("run_no", F.row_number().over(w))
            .withColumn("prev_run_id", F.lag("run_id").over(w)))
