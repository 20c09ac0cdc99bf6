"""Item history across completed runs.

Every history operator works on per-run snapshots (one row per run and item)
and a tiny run sequence (``run_id``, ``run_no``).  Per-item windows are
partitioned by ``id``: an item has at most one row per run, so no partition
is ever hot.  The run sequence is one row per run and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.items import REPORT_PRICE_TYPES, sale_price


def with_run_no(snaps: DataFrame, seq: DataFrame) -> DataFrame:
    """Attach ``run_no`` (1-based rank of the completed run)."""
    return snaps.join(F.broadcast(seq.select("run_id", "run_no")), "run_id")


def stock_movements(snaps: DataFrame, seq: DataFrame) -> DataFrame:
    """Non-zero stock deltas between consecutive completed runs of each item."""
    w = Window.partitionBy("id").orderBy("run_no")
    stock = F.coalesce(F.col("stock"), F.lit(0.0))
    rows = (with_run_no(snaps.select("run_id", "id", stock.alias("stock")), seq)
            .withColumn("prev_no", F.lag("run_no").over(w))
            .withColumn("stock_before", F.lag("stock").over(w)))
    return (rows.where(F.col("prev_no") == F.col("run_no") - 1)
            .select("id", "run_id", "stock_before", F.col("stock").alias("stock_after"),
                    (F.col("stock") - F.col("stock_before")).alias("delta"))
            .where(F.col("delta") != 0))


def price_changes(snaps: DataFrame) -> DataFrame:
    """Report price changes of each item against its previous run containing it."""
    w = Window.partitionBy("id").orderBy("run_id")
    priced = snaps.select("id", "run_id", *[sale_price(F.col("salePrices"), n).alias(c)
                                            for c, n in REPORT_PRICE_TYPES])
    lagged = priced.select("id", "run_id", F.lag("run_id").over(w).alias("prev_run"),
                           *[F.col(c) for c, _ in REPORT_PRICE_TYPES],
                           *[F.lag(c).over(w).alias(f"old_{c}") for c, _ in REPORT_PRICE_TYPES])
    entries = F.array(*[F.struct(F.lit(n).alias("price_type"), F.col(f"old_{c}").alias("old_value"),
                                 F.col(c).alias("new_value")) for c, n in REPORT_PRICE_TYPES])
    return (lagged.where(F.col("prev_run").isNotNull())
            .select("id", "run_id", F.inline(entries))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("id", "price_type", "run_id", "old_value", "new_value"))


def absence_gaps(snaps: DataFrame, seq: DataFrame) -> DataFrame:
    """Stretches of completed runs an item missed between two runs it was in."""
    w = Window.partitionBy("id").orderBy("run_no")
    rows = (with_run_no(snaps.select("run_id", "id"), seq)
            .withColumn("prev_no", F.lag("run_no").over(w))
            .where(F.col("prev_no") < F.col("run_no") - 1))
    first_missing = seq.select(F.col("run_no").alias("gone_no"), F.col("run_id").alias("gone_run"))
    return (rows.withColumn("gone_no", F.col("prev_no") + 1)
            .join(F.broadcast(first_missing), "gone_no")
            .select("id", "gone_run", F.col("run_id").alias("back_run"),
                    (F.col("run_no") - F.col("prev_no") - 1).cast("int").alias("runs_missing")))


VERSION_VALUES = ("name", "code", "stock")


def merge_versions(open_versions: DataFrame | None, snaps: DataFrame, run_ids: list[int]) -> DataFrame:
    """Apply runs, given in order, to the item versions that are still open.

    ``open_versions``: (id, valid_from_run, name, code, stock) as left by the
    run before the first of ``run_ids``.  ``snaps``: (run_id, id, name, code,
    stock).  Returns these versions and the new ones with ``valid_to_run``, the
    run that closed them, or null.  An item that is absent from a run or has
    other values there has its version closed.
    """
    seq = snaps.sparkSession.createDataFrame(
        [(run, no) for no, run in enumerate(run_ids, 1)], "run_id bigint, run_no int")
    rows = with_run_no(snaps, seq).select("id", "run_no", F.col("run_id").alias("valid_from_run"), *VERSION_VALUES)
    if open_versions is not None:
        rows = rows.unionByName(open_versions.select(
            "id", F.lit(0).alias("run_no"), "valid_from_run", *VERSION_VALUES))
    w = Window.partitionBy("id").orderBy("run_no")
    goes_on = F.coalesce(F.lag("run_no").over(w) == F.col("run_no") - 1, F.lit(False))
    for c in VERSION_VALUES:
        goes_on = goes_on & F.col(c).eqNullSafe(F.lag(c).over(w))
    return (rows.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("_version", F.sum("_begins").over(w))
            .groupBy("id", "_version")
            .agg(F.min("valid_from_run").alias("valid_from_run"), F.max("run_no").alias("_last"),
                 *[F.first(c).alias(c) for c in VERSION_VALUES])
            .select("id", "valid_from_run",
                    F.get(F.lit(run_ids).cast("array<bigint>"), F.col("_last")).alias("valid_to_run"), *VERSION_VALUES))


CURRENT_VALUES = ("type", "name", "code", "path_name", "stock")


def merge_current(state: DataFrame | None, snaps: DataFrame, latest_run: int) -> DataFrame:
    """Merge runs into the current-catalog table keyed by id.

    ``snaps``: (run_id, id, values) of runs that ``state`` does not hold yet,
    in any order: each item keeps the values of the latest run it was in.
    Items missing from ``latest_run``, the latest of all runs, stay with
    ``active`` false.
    """
    rows = snaps.select("id", F.struct(*CURRENT_VALUES).alias("v"), F.col("run_id").alias("first_seen_run"),
                        F.col("run_id").alias("last_seen_run"), F.lit(1).alias("runs_seen"))
    if state is not None:
        rows = rows.unionByName(state.select(
            "id", F.struct(*CURRENT_VALUES).alias("v"), "first_seen_run", "last_seen_run", "runs_seen"))
    merged = rows.groupBy("id").agg(
        F.max_by("v", "last_seen_run").alias("v"), F.min("first_seen_run").alias("first_seen_run"),
        F.max("last_seen_run").alias("last_seen_run"), F.sum("runs_seen").cast("int").alias("runs_seen"))
    return merged.select("id", "v.*", "first_seen_run", "last_seen_run", "runs_seen",
                         (F.col("last_seen_run") == F.lit(latest_run)).alias("active"))
