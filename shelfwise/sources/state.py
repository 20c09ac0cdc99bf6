"""Diff state: the ``(code, stock)`` rows left by the last published run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import list_dirs
from shelfwise.sinks.writers import CSV_TEXT_OPTIONS, STATE_SCHEMA, state_path


def state_runs(spark: SparkSession, state_root: str) -> list[int]:
    """Run ids that have a written state, ascending."""
    return sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, state_root)
                  if d.startswith("run_id="))


def read_state(spark: SparkSession, state_root: str, run_id: int) -> DataFrame:
    """The state written for ``run_id``; codes are text, leading zeros kept."""
    return (spark.read.schema(STATE_SCHEMA).options(**CSV_TEXT_OPTIONS)
            .csv(state_path(state_root, run_id)))


def latest_state_before(spark: SparkSession, state_root: str, run_id: int) -> tuple[int | None, DataFrame | None]:
    """The newest state written for a run before ``run_id`` (None if there is none)."""
    earlier = [r for r in state_runs(spark, state_root) if r < run_id]
    if not earlier:
        return None, None
    prev = earlier[-1]
    return prev, read_state(spark, state_root, prev)
