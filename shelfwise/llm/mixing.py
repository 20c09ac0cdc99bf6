"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to occur as often as the source's
target asks.  These expectations are summed up along the documents in order of
size, one random offset is added, and a document is emitted once for each
whole number that its share of the sum crosses.  Neighbours in that order have
nearly the same size, so the words taken come close to the target.  Documents
that alone hold a good part of a target are drawn first, by the same rule; the
expectation of the others then makes up for what those took.

The prefix sum never brings a source into one task: documents are counted in
small buckets of like size, the buckets' counts are summed up, and documents
are numbered within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.own_columns import with_own_columns
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
LONG_SHARE = 0.03  # documents above this share of their source's target are drawn first
ADDED = ["size", "source_size", "target", "copies"]
BUCKETS_PER_SIZE = 16  # for up to a million documents; grows with their number


def word_count(text: str = "text") -> Column:
    """Number of words: runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row per source.

    The sources, by code point with null last, take the weights in turn and
    share the total size.  No target exceeds ``max_repeats`` times its source;
    what is cut off goes to the others by weight.  In order of
    limit per weight, the sources up to some point are at their limits and the
    rest share what remains.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.lit(list(weights)), turn + 1).cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = ((F.sum("source_size").over(everything) - before)
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    level = F.first(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share")), ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return limited.withColumn("share", share).withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix holds the document.

    Reruns with one ``seed`` agree; rows that are equal in id, source and text
    may swap their copies.  Empty and null texts have size 0.  Columns of
    ``docs`` with these four names are replaced, others are kept.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    per_size = BUCKETS_PER_SIZE * (1 + docs.count() // 1_000_000)
    bucket = ["_source", "_class", "_part"]
    sized = docs.select(*kept, word_count().alias("size")).withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_class": _size_class(F.col("size")),
        "_part": F.pmod(F.xxhash64("doc_id", "size"), F.lit(per_size)).cast("int")})
    buckets = materialize(sized.groupBy("source", *bucket).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("_source", "_long").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        buckets.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("_long", F.col("_class") >= _size_class(F.col("target") * LONG_SHARE))
        .withColumn("_start", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
        .select(*bucket, "_long", "_start", "words", "source_size", "target"), "mix-starts")

    def draw(starts: DataFrame, expected: Column) -> DataFrame:
        within = Window.partitionBy(*bucket).orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        place = F.col("_start") + F.row_number().over(within)
        offset = F.pmod(F.xxhash64(F.lit(seed), "_source", "_long"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        return (sized.join(starts, bucket).withColumns({"_place": place, "_expected": expected}).withColumn(
            "copies", F.least(F.floor(offset + F.col("_expected") * F.col("_place"))
                              - F.floor(offset + F.col("_expected") * (F.col("_place") - 1)), F.lit(max_repeats)).cast("int")))

    even = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    long_taken = (draw(starts.where("_long"), even).groupBy("_source")
                  .agg(F.sum(F.col("size") * F.col("copies")).alias("_taken")))
    short_size = starts.where("NOT _long").groupBy("_source").agg(F.sum("words").alias("_short"))
    rest = materialize(starts.join(long_taken, "_source", "left").join(short_size, "_source", "left"), "mix-starts")
    left = F.greatest(F.col("target") - F.coalesce("_taken", F.lit(0)), F.lit(0.0))
    expected = F.when(F.col("_long") | (F.coalesce("_short", F.lit(0)) == 0), even).otherwise(
        F.least(left / F.nullif(F.col("_short"), F.lit(0)), F.lit(float(max_repeats))))
    return draw(rest, expected).select(*kept, *ADDED)


def _size_class(size: Column) -> Column:
    """Classes of like sizes, eight to each doubling."""
    return F.floor(F.log2(size + 1.0) * 8).cast("int")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it was drawn, with their columns as they were.

    Texts without words add nothing to a source; they are drawn like the others.
    """
    return with_own_columns(docs, ADDED, lambda d: mix_sources(d, **options).where("copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "copies"))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; ``taken`` counts its words in the mix."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
