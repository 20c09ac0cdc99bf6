"""Per-run item snapshots: one row per item id and run.

A scan over a changing collection repeats some items at another position and
lands some page slices twice; every consumer wants one row per item, the one
read first (smallest ``pos``).  Deduplication is a window over the item key
hash-partitioned on ``id`` alone: items are never hot keys (at most one row
per run survives), and the ``id`` partitioning is reused by later joins on the
item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.links import clean_link_id, link_id
from shelfwise.operators.runs import rows_of_run, rows_of_runs


def copy_preference(df: DataFrame) -> list:
    """Order among copies read at the same position.

    A page slice landed twice can hold copies that differ (a field lost in one
    of them).  The copy with the latest ``updated`` wins, then the latest
    ``fetched_at``, then the larger ``stock`` and ``stockDays`` and the
    smaller ``code``, ``name``, ``article`` and ``pathName`` (nulls last).
    Only these scalar columns take part, so deduplication never forces a scan
    to read the nested columns a query does not use.
    """
    cols = set(df.columns)
    order = [F.col(c).desc_nulls_last() for c in TIE_BREAK_LATEST if c in cols]
    order += [F.col(c).desc_nulls_last() for c in TIE_BREAK_VALUES if c in cols]
    order += [F.col(c).asc_nulls_last() for c in TIE_BREAK_TEXT if c in cols]
    return order


# Tie-breaks among same-position copies: latest first, then values (largest
# first), then text (smallest first).
TIE_BREAK_LATEST = ("updated", "fetched_at")
TIE_BREAK_VALUES = ("stock", "stockDays")
TIE_BREAK_TEXT = ("code", "name", "article", "pathName")


def first_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: str = "pos") -> DataFrame:
    """Keep the row with the smallest ``order`` per key (ties: :func:`copy_preference`)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc(), *copy_preference(df))
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def run_snapshot(assortment: DataFrame, run_id: int | None) -> DataFrame:
    """One row per id of one run's assortment, the smallest ``pos`` winning."""
    return first_per_key(rows_of_run(assortment, run_id), ["id"])


def completed_snapshots(assortment: DataFrame, scan_runs: DataFrame,
                        run_ids: list[int] | None = None) -> DataFrame:
    """One row per (run_id, id) over the completed runs (or ``run_ids``)."""
    return first_per_key(rows_of_runs(assortment, scan_runs, run_ids), ["run_id", "id"])


def with_item_links(df: DataFrame) -> DataFrame:
    """Add ``item_type``, ``parent_id`` (variant's product) and ``folder_id``."""
    return (df.withColumn("item_type", F.col("meta.type"))
            .withColumn("parent_id", link_id(F.col("product.meta.href")))
            .withColumn("folder_id", link_id(F.col("productFolder.meta.href"))))


# Reasons a landed assortment row cannot be used.
UNUSABLE_REASONS = ("no_id", "no_href", "id_mismatch")


def assortment_usability(df: DataFrame) -> DataFrame:
    """Add ``reason``: null for a usable row, else why it is unusable."""
    href = F.col("meta.href")
    return df.withColumn(
        "reason",
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("no_id"))
        .when(href.isNull(), F.lit("no_href"))
        .when(clean_link_id(href) != F.col("id"), F.lit("id_mismatch")))


def ingest_snapshot(assortment: DataFrame, scan_runs: DataFrame,
                    run_ids: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean per-run snapshot of completed runs and the quarantined rows.

    Returns ``(snapshot, quarantine)``.  The snapshot has one row per
    (run_id, id) among usable rows, taken from the smallest ``pos``, with
    ``read_count`` the number of usable rows read for that item in that run.
    """
    rows = assortment_usability(rows_of_runs(assortment, scan_runs, run_ids))
    usable = rows.where(F.col("reason").isNull()).drop("reason")
    quarantine = rows.where(F.col("reason").isNotNull())
    w_all = Window.partitionBy("run_id", "id")
    w = w_all.orderBy(F.col("pos").asc(), *copy_preference(usable))
    snap = (usable
            .withColumn("read_count", F.count(F.lit(1)).over(w_all).cast("int"))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(
                "run_id", "id", "pos",
                F.col("meta.type").alias("type"),
                link_id(F.col("product.meta.href")).alias("parent_id"),
                link_id(F.col("productFolder.meta.href")).alias("folder_id"),
                "name", "code",
                F.col("pathName").alias("path_name"),
                F.col("variantsCount").alias("variants_count"),
                "stock", "updated", "fetched_at", "read_count"))
    return snap, quarantine
