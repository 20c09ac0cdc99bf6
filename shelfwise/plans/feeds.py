"""Feed queries: run the run-by-run streams over the landed tables, read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import sql_parts as S
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import table_path
from shelfwise.streaming import feeds as FD
from shelfwise.streaming.fetch_volume import fetch_volume_by_hour


def catalog_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every completed run's change report, labelled against the state left before it."""
    return FD.run_change_feed(spark, root, FD.default_source(root), new_work_dir(spark, "change-feed"))


def stock_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-item stock changes emitted as each run completes."""
    return FD.run_stock_change_stream(spark, root, FD.default_source(root), new_work_dir(spark, "stock-changes"))


def stock_status_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock and back-in-stock alerts between consecutive completed runs."""
    return FD.run_stock_status_alerts(spark, root, FD.default_source(root), new_work_dir(spark, "stock-alerts"))


def stock_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock reports of all completed runs, published run by run."""
    return FD.run_stock_report_history(spark, root, FD.default_source(root), new_work_dir(spark, "stock-history"))


def fetch_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per hour of fetch time and run, late pages included."""
    return fetch_volume_by_hour(spark, table_path(root, "assortment"), new_work_dir(spark, "fetch-volume"))


_RUNS = ("runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM "
         "(SELECT DISTINCT run_id FROM scan_runs WHERE status = 'completed'))")


def _all_reports() -> str:
    """Catalog reports of every completed run, with run_id (DuckDB)."""
    cond = "(a.variantsCount > 0 OR a.meta.type = 'variant')"
    snap = ("SELECT * EXCLUDE (rn_) FROM (SELECT a.*, row_number() OVER (PARTITION BY run_id, id "
            f"ORDER BY {S.COPY_ORDER}) AS rn_ FROM assortment a WHERE {cond} AND run_id IN "
            "(SELECT run_id FROM scan_runs WHERE status = 'completed')) WHERE rn_ = 1")
    return f"""
    SELECT s.run_id,
      CASE WHEN s.meta.type = 'variant' THEN coalesce(p.pathName, '') ELSE coalesce(s.pathName, '') END AS path,
      s.name, coalesce(s.characteristics[1].value, 'base') AS category, s.code,
      CAST(NULL AS INTEGER) AS seq_no, '-' AS in_placement_plan, '-' AS photo_on_server,
      coalesce(s.stockDays, 0) AS stock_days, coalesce(s.stock, 0) AS stock, s.id,
      {S.ean13('s.barcodes')} AS ean13, {S.report_prices('s.salePrices')}
    FROM ({snap}) s
    LEFT JOIN ({snap}) p ON s.meta.type = 'variant' AND p.variantsCount > 0 AND p.run_id = s.run_id
                         AND p.id = {S.link_id('s.product.meta.href')}
    """


CATALOG_CHANGE_FEED_SQL = f"""
WITH {_RUNS}, rep AS ({_all_reports()})
SELECT c.run_id, c.path, c.name, c.category, c.code, c.seq_no, c.in_placement_plan, c.photo_on_server,
       c.stock_days, c.stock, c.id, c.ean13, c.price_retail, c.price_marketplace, c.price_small_wholesale,
       c.price_medium_wholesale,
       CASE WHEN r.prev IS NULL THEN ''
            WHEN c.code IS NULL OR NOT EXISTS (SELECT 1 FROM rep p WHERE p.run_id = r.prev AND p.code = c.code) THEN 'New'
            WHEN EXISTS (SELECT 1 FROM rep p, rep c2 WHERE p.run_id = r.prev AND c2.run_id = c.run_id
                         AND p.code = c.code AND c2.code = c.code AND p.stock <> c2.stock) THEN 'Stock Changed'
            ELSE '' END AS change
FROM rep c JOIN runs r ON r.run_id = c.run_id
UNION ALL
SELECT r.run_id, NULL, NULL, NULL, p.code, NULL, NULL, NULL, NULL, p.stock, NULL, NULL, NULL, NULL, NULL, NULL,
       'Disappeared'
FROM runs r JOIN rep p ON p.run_id = r.prev
WHERE p.code IS NULL OR NOT EXISTS (SELECT 1 FROM rep c WHERE c.run_id = r.run_id AND c.code = p.code)
"""

STOCK_CHANGE_STREAM_SQL = f"""
WITH s AS ({S.COMPLETED_SNAPSHOTS}),
x AS (SELECT run_id, id, code, coalesce(stock, 0) AS new_stock,
             lag(coalesce(stock, 0)) OVER (PARTITION BY id ORDER BY run_id) AS old_stock,
             row_number() OVER (PARTITION BY id ORDER BY run_id) AS k FROM s)
SELECT run_id, id, code, old_stock, new_stock FROM x WHERE k > 1 AND old_stock <> new_stock
"""

STOCK_STATUS_ALERTS_SQL = f"""
WITH s AS ({S.COMPLETED_SNAPSHOTS}), {_RUNS}
SELECT c.run_id, c.id, c.code,
       CASE WHEN coalesce(p.stock, 0) > 0 THEN 'out' ELSE 'back' END AS alert, coalesce(c.stock, 0) AS stock
FROM s c JOIN runs r ON r.run_id = c.run_id JOIN s p ON p.run_id = r.prev AND p.id = c.id
WHERE (coalesce(p.stock, 0) > 0 AND coalesce(c.stock, 0) <= 0) OR (coalesce(p.stock, 0) <= 0 AND coalesce(c.stock, 0) > 0)
"""

FETCH_VOLUME_BY_HOUR_SQL = """
WITH f AS (SELECT run_id, min(fetched_at) AS first_fetch FROM assortment GROUP BY run_id)
SELECT date_trunc('hour', a.fetched_at) AS hour_start, a.run_id, count(*) AS row_count,
       count(*) FILTER (WHERE a.fetched_at > f.first_fetch + INTERVAL 1 HOUR) AS late_rows
FROM assortment a JOIN f ON f.run_id = a.run_id GROUP BY 1, 2
"""


def _stock_history_sql() -> str:
    from shelfwise.plans.stock import _named_char_sql
    return f"""
    WITH sr AS (SELECT * EXCLUDE (rn_) FROM (SELECT a.*, row_number() OVER (PARTITION BY run_id, pos
                ORDER BY {S.STOCK_COPY_ORDER}) AS rn_ FROM stock_rows a
                WHERE run_id IN (SELECT run_id FROM scan_runs WHERE status = 'completed')) WHERE rn_ = 1),
    i AS ({S.COMPLETED_SNAPSHOTS})
    SELECT sr.run_id, sr.pos, concat(coalesce(sr.folder.pathName, ''), '/', coalesce(sr.folder.name, '')) AS path,
      sr.name, {_named_char_sql('i.characteristics', 'Категория', "'dNf'")} AS category, sr.code,
      coalesce(sr.stock, 0) AS stock, coalesce(sr.stockDays, 0) AS stock_days, {S.report_prices('i.salePrices')}
    FROM sr JOIN i ON i.run_id = sr.run_id AND i.id = {S.clean_link_id('sr.meta.href')}
    WHERE sr.meta.href IS NOT NULL AND sr.meta.href <> ''
    """


STOCK_REPORT_HISTORY_SQL = _stock_history_sql()
