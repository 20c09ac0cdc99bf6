"""Run-by-run feeds: change feed, stock changes, stock alerts, stock history.

Each feed is a handler for completed runs plus a function that runs it on the
stream of scan runs.  Its result does not depend on how runs fall into
micro-batches, nor on the order in which they complete.  Layout under a feed's ``out`` folder:

* ``out/rows``       published rows, partitioned by ``run_id``;
* ``out/state``      per-run state folders (``run_id=<run>``), read by later runs;
* ``out/checkpoint`` the streaming checkpoint.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import runs as R
from shelfwise.operators.catalog import catalog_report
from shelfwise.operators.diff import label_changes
from shelfwise.operators.snapshots import completed_snapshots
from shelfwise.operators.stock import enrich, one_per_position
from shelfwise.plans.catalog import CHANGE_REPORT_COLUMNS
from shelfwise.sinks.writers import append_runs, materialize, write_states
from shelfwise.sources.state import read_state, state_runs
from shelfwise.sources.tables import Tables, table_path
from shelfwise.streaming.runs import read_partitioned, run_feed


def compared_runs(known: list[int], new: list[int]) -> list[tuple[int, int | None]]:
    """(run, run before it) for the new runs and for known ones that directly follow a new one.

    A run that completes late thus has the run after it compared again.
    """
    runs = sorted({*known, *new})
    before = dict(zip(runs[1:], runs))
    return [(r, before.get(r)) for r in runs if r in new or before.get(r) in new]


def rows_before(rows: DataFrame, compared: list[tuple[int, int | None]],
                read: Callable[[int], DataFrame]) -> DataFrame:
    """For each compared run the rows of the run before it, under the compared run's ``run_id``.

    ``rows`` has the rows of the compared runs; ``read`` gives the stored ones
    of any other run.
    """
    for run in {before for _, before in compared} - {None, *[r for r, _ in compared]}:
        rows = rows.unionByName(read(run).withColumn("run_id", F.lit(run).cast("bigint")))
    pairs = rows.sparkSession.createDataFrame(
        [(b, r) for r, b in compared if b is not None], "run_id bigint, next_run bigint")
    return rows.join(F.broadcast(pairs), "run_id").drop("run_id").withColumnRenamed("next_run", "run_id")


def write_run_states(rows: DataFrame, state: str, run_ids: list[int]) -> None:
    """Write ``rows`` as the states of ``run_ids``; a run without rows gets an empty one."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(state))
    for run_id in set(run_ids) - {r.run_id for r in rows.select("run_id").distinct().collect()}:
        rows.limit(0).drop("run_id").write.mode("overwrite").parquet(f"{state}/run_id={run_id}")


# ---------------------------------------------------------------- change feed

def publish_catalog_changes(spark: SparkSession, tables: Tables, out: str, run_ids: list[int]) -> None:
    """Publish completed runs in one pass, each labelled against the run before it.

    Their catalog reports are computed together and written once.  The very
    first run has every label ``''``.  Rows and per-run states are written
    with dynamic partition overwrite, so replaying the batch gives the same
    result.
    """
    compared = compared_runs(state_runs(spark, f"{out}/state"), run_ids)
    runs = [r for r, _ in compared]
    rows = R.rows_of_runs(tables.assortment, tables.scan_runs, runs)
    current = materialize(catalog_report(rows, by=("run_id",)).drop("pos"), "feed-reports")
    previous = rows_before(current.select("run_id", "code", "stock"), compared,
                           lambda run: read_state(spark, f"{out}/state", run))
    first = F.col("run_id").isin([r for r, before in compared if before is None])
    labelled = label_changes(current, previous, by=("run_id",)).withColumn(
        "change", F.when(first, F.lit("")).otherwise(F.col("change")))
    append_runs(labelled.select("run_id", *CHANGE_REPORT_COLUMNS), f"{out}/rows", runs)
    write_states(current.select("run_id", "code", "stock"), f"{out}/state", runs)


CHANGE_FEED_COLUMNS = ["run_id", *CHANGE_REPORT_COLUMNS]
CHANGE_FEED_SCHEMA = (
    "run_id bigint, path string, name string, category string, code string, seq_no int, "
    "in_placement_plan string, photo_on_server string, stock_days double, stock double, id string, "
    "ean13 string, price_retail double, price_marketplace double, price_small_wholesale double, "
    "price_medium_wholesale double, change string")


def run_change_feed(spark: SparkSession, root: str, scan_runs_path: str, out: str) -> DataFrame:
    tables = Tables(spark, root)
    run_feed(spark, scan_runs_path, f"{out}/checkpoint", name="change_feed",
             handle_runs=lambda run_ids: publish_catalog_changes(spark, tables, out, run_ids))
    return read_partitioned(spark, f"{out}/rows", CHANGE_FEED_COLUMNS, CHANGE_FEED_SCHEMA)


# ---------------------------------------------------------------- stock changes

FULL_STATE_AFTER = 50  # runs whose changes are read before all items' stock is written anew


def stock_before(spark: SparkSession, out: str, run_id: int) -> DataFrame | None:
    """(run_id, id, stock): every item's last change of stock before ``run_id``, or None for the first run."""
    full = [r for r in state_runs(spark, f"{out}/full") if r < run_id][-1:]
    changes = [r for r in state_runs(spark, f"{out}/state") if r < run_id and r > max(full, default=0)]
    parts = [spark.read.option("basePath", f"{out}/{kind}").parquet(*[f"{out}/{kind}/run_id={r}" for r in runs])
             .select(F.col("run_id").cast("bigint"), "id", "stock") for kind, runs in (("full", full), ("state", changes)) if runs]
    if not parts:
        return None
    last = F.max_by(F.struct("run_id", "stock"), "run_id").alias("last")
    return functools.reduce(DataFrame.unionByName, parts).groupBy("id").agg(last).select("last.run_id", "id", "last.stock")


def publish_stock_changes(spark: SparkSession, tables: Tables, out: str, run_ids: list[int]) -> None:
    """Emit each run's stock changes against the items' last known stock.

    State ``out/state/run_id=<run>`` holds only the items that are new or whose
    stock changed in that run, so storage follows the changes.  Every
    ``FULL_STATE_AFTER`` runs the stock of all items goes to ``out/full``, so
    that no run has to read a long history.  All runs from the first new one on
    are computed together, so runs known already follow one that completes late.
    """
    known, full = state_runs(spark, f"{out}/state"), state_runs(spark, f"{out}/full")
    runs = [r for r in sorted({*known, *run_ids}) if r >= min(run_ids)]
    stocks = completed_snapshots(tables.assortment, tables.scan_runs, runs).select(
        "run_id", "id", "code", F.coalesce("stock", F.lit(0.0)).alias("stock"))
    before = stock_before(spark, out, runs[0])
    if before is not None:
        stocks = stocks.unionByName(before.withColumn("code", F.lit(None).cast("string")))
    w = Window.partitionBy("id").orderBy("run_id")
    stocks = materialize(stocks.withColumns({
        "old_stock": F.lag("stock").over(w), "next_run": F.lead("run_id").over(w)}), "stock-changes")
    changed = stocks.where((F.col("run_id") >= runs[0]) & ~F.col("old_stock").eqNullSafe(F.col("stock")))
    append_runs(changed.where("old_stock IS NOT NULL").select("run_id", "id", "code", "old_stock", F.col("stock").alias("new_stock")),
                f"{out}/rows", runs)
    write_run_states(changed.select("run_id", "id", "stock"), f"{out}/state", runs)
    since = [r for r in {*known, *runs} if r > max((r for r in full if r < runs[0]), default=0)]
    due = sorted({r for r in full if r >= runs[0]} | ({runs[-1]} if len(since) >= FULL_STATE_AFTER else set()))
    if due:
        held = F.filter(F.lit(due).cast("array<bigint>"), lambda r: (r >= F.col("run_id")) & (
            F.col("next_run").isNull() | (r < F.col("next_run"))))
        write_run_states(stocks.select(F.explode(held).alias("run_id"), "id", "stock"), f"{out}/full", due)


def run_stock_change_stream(spark: SparkSession, root: str, scan_runs_path: str, out: str) -> DataFrame:
    tables = Tables(spark, root)
    run_feed(spark, scan_runs_path, f"{out}/checkpoint", name="stock_changes",
             handle_runs=lambda run_ids: publish_stock_changes(spark, tables, out, run_ids))
    return read_partitioned(spark, f"{out}/rows", ["run_id", "id", "code", "old_stock", "new_stock"],
                            "run_id bigint, id string, code string, old_stock double, new_stock double")


# ---------------------------------------------------------------- stock alerts

def publish_stock_alerts(spark: SparkSession, tables: Tables, out: str, run_ids: list[int]) -> None:
    """Alert items that ran out of stock or came back, each run against the run before it.

    Every run's ``(id, stock)`` becomes state for later runs.
    """
    compared = compared_runs(state_runs(spark, f"{out}/state"), run_ids)
    runs = [r for r, _ in compared]
    snaps = materialize(completed_snapshots(tables.assortment, tables.scan_runs, runs).select(
        "run_id", "id", "code", F.coalesce("stock", F.lit(0.0)).alias("stock")), "alert-snapshots")
    previous = rows_before(snaps.select("run_id", "id", "stock"), compared,
                           lambda run: spark.read.parquet(f"{out}/state/run_id={run}"))
    alert = (F.when((F.col("prev_stock") > 0) & (F.col("stock") <= 0), "out")
             .when((F.col("prev_stock") <= 0) & (F.col("stock") > 0), "back"))
    alerts = (snaps.join(previous.withColumnRenamed("stock", "prev_stock"), ["run_id", "id"])
              .select("run_id", "id", "code", alert.alias("alert"), "stock")
              .where(F.col("alert").isNotNull()))
    append_runs(alerts, f"{out}/rows", runs)
    write_run_states(snaps.select("run_id", "id", "stock"), f"{out}/state", runs)


def run_stock_status_alerts(spark: SparkSession, root: str, scan_runs_path: str, out: str) -> DataFrame:
    tables = Tables(spark, root)
    run_feed(spark, scan_runs_path, f"{out}/checkpoint", name="stock_alerts",
             handle_runs=lambda run_ids: publish_stock_alerts(spark, tables, out, run_ids))
    return read_partitioned(spark, f"{out}/rows", ["run_id", "id", "code", "alert", "stock"],
                            "run_id bigint, id string, code string, alert string, stock double")


# ---------------------------------------------------------------- stock report history

STOCK_HISTORY_COLUMNS = [
    "run_id", "pos", "path", "name", "category", "code", "stock", "stock_days", "price_retail",
    "price_marketplace", "price_small_wholesale", "price_medium_wholesale"]


def publish_stock_reports(spark: SparkSession, tables: Tables, out: str, run_ids: list[int]) -> None:
    """Publish the stock reports of several runs in one pass (one partition per run)."""
    rows = one_per_position(R.rows_of_runs(tables.stock_rows, tables.scan_runs, run_ids))
    items = completed_snapshots(tables.assortment, tables.scan_runs, run_ids)
    append_runs(enrich(rows, items).drop("seq_no"), f"{out}/rows", run_ids)


def run_stock_report_history(spark: SparkSession, root: str, scan_runs_path: str, out: str) -> DataFrame:
    tables = Tables(spark, root)
    run_feed(spark, scan_runs_path, f"{out}/checkpoint", name="stock_history",
             handle_runs=lambda run_ids: publish_stock_reports(spark, tables, out, run_ids))
    return read_partitioned(
        spark, f"{out}/rows", STOCK_HISTORY_COLUMNS,
        "run_id bigint, pos bigint, path string, name string, category string, code string, stock double, "
        "stock_days double, price_retail double, price_marketplace double, price_small_wholesale double, "
        "price_medium_wholesale double")


def default_source(root: str) -> str:
    return table_path(root, "scan_runs")
