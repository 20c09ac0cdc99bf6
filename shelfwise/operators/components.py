"""Connected components of links between rows, or of rows that share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sinks.writers import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``, of one type that has an order).

    ``component`` is the smallest node that the links reach.  Rounds of large
    and small stars pull every node's neighbours towards the smallest one seen,
    which takes few rounds even for long chains; the loop ends when nothing
    changes.  A hub's rows meet in minimums that combine before the shuffle and
    in joins that adaptive execution can split.  Each round is written to the
    shared checkpoint folder.
    """
    pairs = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = materialize(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        pairs = materialize(
            large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(lowest).distinct(), "links")
        new = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state = new
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(pairs.select(F.col("v"), F.col("v")).distinct()))


def groups_by_value(edges: DataFrame) -> DataFrame:
    """(id, group_id, group_size) for ``edges`` (``id``, ``value``): ids that share a value, directly or through others.

    ``group_id`` is the smallest id of the group.  A value links its ids to the
    smallest of them, so one that very many ids share adds one link for each.
    """
    edges = materialize(edges.select("id", "value").distinct(), "shared-values")
    lowest = edges.groupBy("value").agg(F.min("id").alias("b"))
    linked = connected_components(edges.join(lowest, "value").select(F.col("id").alias("a"), "b"))
    groups = materialize(edges.select("id").distinct().join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")), "groups")
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("id", "group_id", "group_size")
