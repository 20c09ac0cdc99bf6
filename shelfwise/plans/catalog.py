"""Catalog reports and change reports over the landed assortment scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.styles import change_fill
from shelfwise.operators import runs as R
from shelfwise.operators.catalog import REPORT_COLUMNS, catalog_report, full_catalog_report
from shelfwise.operators.diff import label_changes
from shelfwise.plans import sql_parts as S
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import Tables

CHANGE_REPORT_COLUMNS = REPORT_COLUMNS + ("change",)


def run_catalog_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Catalog report of one run (default: the latest completed run), with ``pos``."""
    t = Tables(spark, root)
    run = R.latest_completed_run(t.scan_runs) if run_id is None else run_id
    return catalog_report(R.rows_of_run(t.assortment, run))


LATEST_CATALOG_REPORT_SQL = S.catalog_report(S.LATEST_RUN)


def run_full_catalog_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Catalog report over every item type of one run, with ``kind``."""
    t = Tables(spark, root)
    run = R.latest_completed_run(t.scan_runs) if run_id is None else run_id
    return full_catalog_report(R.rows_of_run(t.assortment, run))


LATEST_FULL_CATALOG_REPORT_SQL = f"""
WITH s AS ({S.snapshot(S.LATEST_RUN)}),
p AS (SELECT id AS pid, pathName AS ppath FROM ({S.snapshot(S.LATEST_RUN, "variantsCount > 0")}))
SELECT
  CASE WHEN s.meta.type = 'variant' THEN coalesce(p.ppath, '') ELSE coalesce(s.pathName, '') END AS path,
  s.name, coalesce(s.characteristics[1].value, 'base') AS category, s.code,
  coalesce(s.stockDays, 0) AS stock_days, coalesce(s.stock, 0) AS stock, s.id,
  {S.ean13('s.barcodes')} AS ean13, {S.report_prices('s.salePrices')},
  s.meta.type AS kind, s.pos
FROM s LEFT JOIN p ON s.meta.type = 'variant' AND {S.link_id('s.product.meta.href')} = p.pid
"""


def change_report(spark: SparkSession, root: str, run_id: int | None = None,
                  previous_run_id: int | None = None, use_previous: bool = True) -> DataFrame:
    """Catalog report of a run labelled against an earlier run's report.

    Defaults: the latest completed run against the completed run before it.
    Without an earlier run every label is ``''``.  Both reports are
    materialized once, since labelling reads each of them several times.
    """
    t = Tables(spark, root)
    run = R.latest_completed_run(t.scan_runs) if run_id is None else run_id
    prev = previous_run_id
    if prev is None and use_previous and run is not None:
        prev = R.previous_completed_run(t.scan_runs, run)
    current = materialize(catalog_report(R.rows_of_run(t.assortment, run)).drop("pos"), "report")
    previous = None if prev is None else materialize(
        catalog_report(R.rows_of_run(t.assortment, prev)).select("code", "stock"), "report-state")
    return label_changes(current, previous).select(*CHANGE_REPORT_COLUMNS)


def latest_change_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest completed run's catalog report labelled against its predecessor."""
    return change_report(spark, root)


LATEST_CHANGE_REPORT_SQL = S.change_report(S.LATEST_RUN, S.PREVIOUS_RUN)


def change_report_styles(spark: SparkSession, root: str) -> DataFrame:
    """Code, id, label and row fill of every change report row."""
    return latest_change_report(spark, root).select(
        "code", "id", "change", change_fill(F.col("change")).alias("row_fill"))


CHANGE_REPORT_STYLES_SQL = f"""
SELECT code, id, change,
       CASE change WHEN 'New' THEN 'C6EFCE' WHEN 'Disappeared' THEN 'FFC7CE'
                   WHEN 'Stock Changed' THEN 'FFEB9C' END AS row_fill
FROM ({LATEST_CHANGE_REPORT_SQL})
"""


def diff_runs(spark: SparkSession, root: str, run_a: int | None = None,
              run_b: int | None = None) -> DataFrame:
    """Change report of run B against run A, whatever their status.

    Defaults: the earliest and the latest run present in the assortment.
    """
    t = Tables(spark, root)
    if run_a is None or run_b is None:
        bounds = t.assortment.agg(F.min("run_id").alias("a"), F.max("run_id").alias("b")).first()
        run_a = bounds.a if run_a is None else run_a
        run_b = bounds.b if run_b is None else run_b
    return change_report(spark, root, run_id=run_b, previous_run_id=run_a).select(
        "path", "name", "category", "code", "stock", "id", "change")


FIRST_TO_LAST_RUN_DIFF_SQL = f"""
SELECT path, name, category, code, stock, id, change FROM (
{S.change_report("(SELECT max(run_id) FROM assortment)", "(SELECT min(run_id) FROM assortment)")}
)
"""
