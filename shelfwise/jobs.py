"""Publishing jobs: what a scheduled run of each report writes.

Every job takes the folder of landed tables and an output folder.  Jobs
refuse runs that are not completed (nothing is written, earlier state stays),
write nothing for an empty scan, publish history into run partitions (a rerun
replaces its own partition), and keep diff state per run so no job
overwrites what it reads.

Command line::

    python -m shelfwise.jobs change-report --tables <dir> --out <dir> [--run <id>] [--labels]
    python -m shelfwise.jobs stock-report  --tables <dir> --out <dir> [--run <id>]
    python -m shelfwise.jobs in-stock-report --tables <dir> --out <dir> [--run <id>]
    python -m shelfwise.jobs catalog-report --tables <dir> --out <dir> [--run <id>] [--labels]
    python -m shelfwise.jobs folder-export --tables <dir> --out <dir> --folder <id> [--direct-only]
    python -m shelfwise.jobs price-list --tables <dir> --out <dir> --folder <id>
    python -m shelfwise.jobs price-lists --tables <dir> --out <dir>
    python -m shelfwise.jobs documents --tables <dir> --out <dir>
    python -m shelfwise.jobs release --tables <dir> --out <dir> [--run <id>]
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import runs as R
from shelfwise.operators.catalog import catalog_report, labelled
from shelfwise.operators.diff import label_changes
from shelfwise.plans.catalog import CHANGE_REPORT_COLUMNS
from shelfwise.sinks.writers import CSV_TEXT_OPTIONS, append_run, export_report, output_name, replace_table, write_state
from shelfwise.sources.state import latest_state_before
from shelfwise.sources.tables import Tables


class RunNotPublishable(RuntimeError):
    """The run is not completed; publishing it would spread a partial scan."""


def _run_and_time(t: Tables, run_id: int | None, require_completed: bool = True) -> tuple[int, dt.datetime]:
    run = R.latest_completed_run(t.scan_runs) if run_id is None else run_id
    row = t.scan_runs.where(F.col("run_id") == F.lit(run)).select("status", "started_at").first()
    if row is None:
        raise RunNotPublishable(f"run {run} is not in scan_runs")
    if require_completed and row.status != R.COMPLETED:
        raise RunNotPublishable(f"run {run} has status {row.status}")
    return run, row.started_at


def completed_run(t: Tables, run_id: int | None) -> int:
    """The given run (default: the latest completed one), refused unless it is completed."""
    return _run_and_time(t, run_id)[0]


def publish_change_report(spark: SparkSession, tables: str, out: str, run_id: int | None = None,
                          products_table: str | None = None, labels: bool = False) -> dict:
    """Label a completed run's catalog report against the stored state and publish it.

    Writes the labelled report as ``out/reports/catalog_change_report_<time>``,
    the current rows into ``out/history`` (partition of the run), the
    ``(code, stock)`` state of the current rows as ``out/state/run_id=<run>``,
    and replaces the current-products table (``products_table`` or
    ``out/current_products``) with the current rows, unless a later run did so
    before.  With ``labels`` the
    report's columns carry the labels that its readers know.
    """
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    current = catalog_report(R.rows_of_run(t.assortment, run)).drop("pos").cache()
    if current.isEmpty():
        current.unpersist()
        return {"run_id": run, "published": False}
    _, previous = latest_state_before(spark, f"{out}/state", run)
    changes = label_changes(current, previous).select(*CHANGE_REPORT_COLUMNS).cache()
    report = export_report(labelled(changes) if labels else changes, f"{out}/reports", "catalog_change_report", dt.datetime.now())
    current_rows = changes.where(F.col("change") != "Disappeared")
    append_run(current_rows, f"{out}/history", run)
    write_state(current.select("code", "stock"), f"{out}/state", run)
    replace_table(current_rows, products_table or f"{out}/current_products", run)
    changes.unpersist()
    current.unpersist()
    return {"run_id": run, "published": True, "report": report}


def publish_stock_report(spark: SparkSession, tables: str, out: str, run_id: int | None = None) -> dict:
    """Publish a completed run's stock report and count the rows it dropped, by reason."""
    from shelfwise.plans.stock import report_for_run
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    dropped = Observation()
    append_run(report_for_run(t, run, dropped).drop("run_id"), f"{out}/history", run)
    counts = {reason: n for reason, n in dropped.get.items() if n}
    spark.createDataFrame(sorted(counts.items()), "reason string, rows bigint") \
        .write.mode("overwrite").parquet(f"{out}/dropped/run_id={run}")
    return {"run_id": run, "dropped": counts}


def publish_in_stock_report(spark: SparkSession, tables: str, out: str, run_id: int | None = None) -> dict:
    """Publish a completed run's in-stock change report and its ``(code, stock)`` state."""
    from shelfwise.plans.stock import IN_STOCK_COLUMNS, in_stock_rows
    from shelfwise.operators.diff import diff_appended
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    current = in_stock_rows(t, run).cache()
    prev = R.previous_completed_run(t.scan_runs, run)
    previous = None if prev is None else in_stock_rows(t, prev)
    rows = diff_appended(current, previous).select(*IN_STOCK_COLUMNS, "change", "stock_current", "stock_previous")
    if current.isEmpty():
        current.unpersist()
        return {"run_id": run, "published": False}
    append_run(rows, f"{out}/history", run)
    write_state(current.select("code", "stock"), f"{out}/state", run)
    current.unpersist()
    return {"run_id": run, "published": True}


def export_catalog_report(spark: SparkSession, tables: str, out: str, run_id: int | None = None,
                          fmt: str = "parquet", labels: bool = False) -> str | None:
    """Write a run's catalog report as ``catalog_report_<time>``, with column ``labels`` if asked; nothing if empty."""
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    report = catalog_report(R.rows_of_run(t.assortment, run))
    return export_report(labelled(report) if labels else report, out, "catalog_report", dt.datetime.now(), fmt=fmt)


def _folder_name(t: Tables, folder_id: str) -> str:
    row = t.folders.where(F.col("id") == F.lit(folder_id)).select("name").first()
    return (row.name if row is not None else folder_id).strip().replace("/", "_")


def export_folder_barcodes(spark: SparkSession, tables: str, out: str, folder_id: str,
                           include_subfolders: bool = True, in_stock: bool = False,
                           run_id: int | None = None, fmt: str = "csv") -> str | None:
    """Write a folder's barcode export as ``<folder id>/<folder name>_<yyyy-MM-dd_HH-mm-ss>``."""
    from shelfwise.plans.folders import folder_barcode_export
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    df = folder_barcode_export(spark, tables, folder_id, include_subfolders, run, in_stock)
    return export_report(df, f"{out}/{folder_id}", _folder_name(t, folder_id), dt.datetime.now(), fmt=fmt)


def export_folder_price_list(spark: SparkSession, tables: str, out: str, folder_id: str,
                             run_id: int | None = None, fmt: str = "csv") -> str | None:
    """Write a folder's price list as ``<folder id>/<folder name>_<yyyy-MM-dd_HH-mm-ss>``."""
    from shelfwise.plans.folders import folder_price_list
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    return export_report(folder_price_list(spark, tables, folder_id, run), f"{out}/{folder_id}",
                         _folder_name(t, folder_id), dt.datetime.now(), fmt=fmt)


def export_all_price_lists(spark: SparkSession, tables: str, out: str, run_id: int | None = None) -> str | None:
    """Write the price lists of all folders as ``folder_id=<id>/list=<folder name>_<yyyy-MM-dd_HH-mm-ss>`` in one pass.

    Folders of equal names lie apart by their ids.  Returns ``out``, or None
    when no folder has items in stock.
    """
    from shelfwise.operators.hierarchy import folder_nodes
    from shelfwise.plans.folders import folder_price_lists_all
    t = Tables(spark, tables)
    run, _ = _run_and_time(t, run_id)
    stamp = output_name("", dt.datetime.now())
    label = F.concat(F.translate(F.trim(F.coalesce("name", "id")), "/", "_"), F.lit("_" + stamp)).alias("list")
    lists = folder_price_lists_all(spark, tables, run).join(folder_nodes(t.folders).select(F.col("id").alias("folder_id"), label), "folder_id")
    if lists.isEmpty():
        return None
    # Dealt by range, so a folder's list comes in few files and a long one in several.
    (lists.repartitionByRange("folder_id", "row_no").sortWithinPartitions("folder_id", "row_no")
     .write.mode("append").partitionBy("folder_id", "list").options(**CSV_TEXT_OPTIONS).csv(out))
    return out


def land_documents(spark: SparkSession, tables: str, out: str) -> dict:
    """Parse raw documents into ``out/documents``; bodies that are not JSON objects
    go with their entity type and position to ``out/quarantine``."""
    from shelfwise.operators import documents as D
    rows = Tables(spark, tables).entity_rows
    parsed = D.document_fields(D.valid_documents(rows))
    parsed.write.mode("overwrite").partitionBy("entity_type").parquet(f"{out}/documents")
    (D.invalid_documents(rows).select("entity_type", "pos", "run_id", "body")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return {"documents": f"{out}/documents", "quarantine": f"{out}/quarantine"}


def main(argv: list[str] | None = None) -> None:
    from shelfwise.session import build_session
    p = argparse.ArgumentParser(prog="shelfwise.jobs")
    p.add_argument("job", choices=["change-report", "stock-report", "in-stock-report", "catalog-report",
                                   "folder-export", "price-list", "price-lists", "documents", "release"])
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--run", type=int)
    p.add_argument("--folder")
    p.add_argument("--direct-only", action="store_true")
    p.add_argument("--in-stock", action="store_true")
    p.add_argument("--labels", action="store_true", help="name report columns by their labels")
    a = p.parse_args(argv)
    spark = build_session("shelfwise-" + a.job)
    if a.job == "change-report":
        print(publish_change_report(spark, a.tables, a.out, a.run, labels=a.labels))
    elif a.job == "stock-report":
        print(publish_stock_report(spark, a.tables, a.out, a.run))
    elif a.job == "in-stock-report":
        print(publish_in_stock_report(spark, a.tables, a.out, a.run))
    elif a.job == "catalog-report":
        print(export_catalog_report(spark, a.tables, a.out, a.run, labels=a.labels))
    elif a.job == "folder-export":
        print(export_folder_barcodes(spark, a.tables, a.out, a.folder, not a.direct_only, a.in_stock, a.run))
    elif a.job == "price-list":
        print(export_folder_price_list(spark, a.tables, a.out, a.folder, a.run))
    elif a.job == "price-lists":
        print(export_all_price_lists(spark, a.tables, a.out, a.run))
    elif a.job == "release":
        from shelfwise.releases import publish_release
        print({"released": publish_release(spark, a.tables, a.out, a.run)})
    else:
        print(land_documents(spark, a.tables, a.out))


if __name__ == "__main__":
    main()
