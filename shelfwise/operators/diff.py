"""Comparing two snapshots of a report by a text key (item code by default).

Codes compare as exact text and a null code never matches anything, so rows
with a null key are labelled without entering any join (no null-key skew).
"Stock changed" holds for a code when any (current, previous) pair of its rows
differs; with ``least(min) != greatest(max)`` over per-code aggregates this is
decided without the many-to-many join the pairwise definition suggests, and
the aggregates combine map-side.  A missing stock counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW = "New"
DISAPPEARED = "Disappeared"
STOCK_CHANGED = "Stock Changed"
UNCHANGED = ""


def _key_summary(df: DataFrame, key: str, value: str, prefix: str, by: tuple[str, ...] = ()) -> DataFrame:
    known = F.coalesce(F.col(value), F.lit(0))
    return (df.where(F.col(key).isNotNull()).groupBy(*by, key)
            .agg(F.min(known).alias(f"{prefix}_min"), F.max(known).alias(f"{prefix}_max")))


def new_items(current: DataFrame, previous: DataFrame, key: str = "code") -> DataFrame:
    """Current rows whose key is not among the previous keys."""
    return current.join(previous.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def disappeared_items(current: DataFrame, previous: DataFrame, key: str = "code",
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Previous rows whose key is gone from the current rows (duplicates kept)."""
    return previous.join(current.select(*by, key).where(F.col(key).isNotNull()).distinct(),
                         [*by, key], "left_anti")


def changed_keys(current: DataFrame, previous: DataFrame, key: str = "code",
                 value: str = "stock") -> DataFrame:
    """Keys present on both sides for which some pair of values differs."""
    cur = _key_summary(current, key, value, "c")
    prev = _key_summary(previous, key, value, "p")
    return (cur.join(prev, key)
            .where(F.least("c_min", "p_min") != F.greatest("c_max", "p_max"))
            .select(key))


def stock_changed_items(current: DataFrame, previous: DataFrame, key: str = "code",
                        value: str = "stock") -> DataFrame:
    """All current rows of a key whose values differ from the previous run."""
    return current.join(changed_keys(current, previous, key, value), key, "left_semi")


def label_changes(current: DataFrame, previous: DataFrame | None, key: str = "code",
                  value: str = "stock", by: tuple[str, ...] = ()) -> DataFrame:
    """Label every current row once and append the disappeared rows.

    ``change`` is ``New``, ``Stock Changed`` or ``''``.  Disappeared rows carry
    only ``by``, the key and the previous value, other columns null.  With no
    previous snapshot at all (``previous is None``) every label is ``''``.
    ``by`` (such as ``run_id``) pairs many comparisons in one pass: previous
    rows carry the value of the current run they are compared with.
    """
    if previous is None:
        return current.withColumn("change", F.lit(UNCHANGED))
    cur = _key_summary(current, key, value, "c", by)
    prev = _key_summary(previous, key, value, "p", by)
    keys = [*by, key]
    status = (cur.join(prev, keys, "left")
              .select(*keys, F.when(F.col("p_min").isNull(), F.lit(NEW))
                      .when(F.least("c_min", "p_min") != F.greatest("c_max", "p_max"),
                            F.lit(STOCK_CHANGED))
                      .otherwise(F.lit(UNCHANGED)).alias("change")))
    keyed = current.where(F.col(key).isNotNull()).join(status, keys, "left")
    unkeyed = current.where(F.col(key).isNull()).withColumn("change", F.lit(NEW))
    labelled = keyed.select(*current.columns, "change").unionByName(
        unkeyed.select(*current.columns, "change"))
    gone = (disappeared_items(current, previous.select(*by, key, value), key, by)
            .withColumn("change", F.lit(DISAPPEARED)))
    return labelled.unionByName(gone, allowMissingColumns=True)


def diff_appended(current: DataFrame, previous: DataFrame | None, key: str = "code",
                  value: str = "stock") -> DataFrame:
    """Older change-report form: all current rows unlabelled, then copies.

    Copies: each current row whose key is new (``New``), each previous row
    whose key is gone (``Disappeared``), and per (current, previous) pair with
    equal non-null key and different value one row holding only the key,
    ``stock_current`` and ``stock_previous`` (``Stock Changed``).
    """
    base = current.withColumn("change", F.lit(None).cast("string"))
    if previous is None:
        return base.withColumn("stock_current", F.lit(None).cast("double")) \
            .withColumn("stock_previous", F.lit(None).cast("double"))
    new = new_items(current, previous, key).withColumn("change", F.lit(NEW))
    gone = disappeared_items(current, previous, key).withColumn("change", F.lit(DISAPPEARED))
    pairs = (current.where(F.col(key).isNotNull()).select(key, F.col(value).alias("stock_current"))
             .join(previous.where(F.col(key).isNotNull())
                   .select(key, F.col(value).alias("stock_previous")), key)
             .where(~F.col("stock_current").eqNullSafe(F.col("stock_previous")))
             .withColumn("change", F.lit(STOCK_CHANGED)))
    return (base.unionByName(new).unionByName(gone, allowMissingColumns=True)
            .unionByName(pairs, allowMissingColumns=True))


def diff_key_presence(current: DataFrame, previous: DataFrame, key: str = "path",
                      order: str = "pos") -> DataFrame:
    """Keys present in exactly one of two snapshots, marked added or removed.

    Per side the row with the greatest ``order`` stands for its key; the
    output keeps that row's columns and adds ``presence``.
    """
    def last_per_key(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != key]
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
                .select(key, "_row.*"))

    cur = last_per_key(current)
    prev = last_per_key(previous)
    added = cur.join(prev.select(key), key, "left_anti").withColumn("presence", F.lit("added"))
    removed = prev.join(cur.select(key), key, "left_anti").withColumn("presence", F.lit("removed"))
    return added.unionByName(removed)
