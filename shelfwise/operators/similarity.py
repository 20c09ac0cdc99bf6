"""Near-duplicate names by Jaccard similarity of character 3-gram sets.

Candidate pairs come from an exact filter rather than from comparing all pairs.
Two sets of similarity t or more differ in few grams.  When all possible grams
are dealt to one part more than that, such sets agree in at least one part, so
names are joined by what they hold of each part.  A part holds several grams
of a name, hence few names share one, however many names have a word in common.
Names that differ in too many of 64 parity bits are dropped within that join,
and every candidate left is verified exactly.  Names are deduplicated before
pairing; items sharing one normalised name are expanded into pairs only at the
end.  The items and the distinct names with their gram sets feed several
branches, so both are written once as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sinks.writers import materialize


def trigram_set(text: Column) -> Column:
    """Distinct character 3-grams of ``text`` (empty when shorter than 3)."""
    n = F.length(text)
    return F.when(n >= 3, F.array_distinct(F.transform(
        F.sequence(F.lit(1), n - 2), lambda i: F.substring(text, i, 3)))).otherwise(
        F.array().cast("array<string>"))


def most_different(n: Column, m: Column, threshold_tenths: int) -> Column:
    """How many grams may be in only one of two sets of ``n`` and ``m`` grams that are similar enough."""
    return F.floor((n + m) * (10 - threshold_tenths) / (10 + threshold_tenths) + 1e-9)


def candidate_names(names: DataFrame, threshold_tenths: int) -> DataFrame:
    """Pairs (a, b) of ``names`` (``node``, ``grams``, ``n``), among them all that are similar enough.

    The number of parts follows from the size of the smaller set of a pair, so
    a name is dealt once for each number that it can meet.
    """
    t = threshold_tenths
    parts = lambda n: most_different(n, F.floor(n * 10 / t + 1e-9), t) + 1
    hashed = names.select("node", "n", F.transform("grams", lambda g: F.xxhash64(g)).alias("hashes"))
    parity = F.aggregate("hashes", F.lit(0).cast("bigint"), lambda x, h: x.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftrightunsigned(h, 32), F.lit(64)).cast("int"))))
    dealt = (hashed.withColumn("parity", parity)
             .withColumn("parts", F.explode(F.sequence(parts(F.ceil(F.col("n") * t / 10 - 1e-9)), parts(F.col("n")))))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))))
    held = F.aggregate(F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == F.col("part")),
                       F.lit(0).cast("bigint"), lambda x, h: x.bitwiseXOR(h))
    dealt = dealt.select("parts", "part", held.alias("held"), "node", "n", "parity")
    side = lambda s: dealt.select("parts", "part", "held", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "parity")])
    return (side("a").join(side("b"), ["parts", "part", "held"])
            .where((F.col("node_a") < F.col("node_b"))
                   & (F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= most_different(F.col("n_a"), F.col("n_b"), t)))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def similar_name_pairs(items: DataFrame, threshold_tenths: int = 9) -> DataFrame:
    """Pairs (id_a < id_b) whose name gram sets have Jaccard >= threshold.

    ``items`` has ``id`` and ``norm_name``.  Names with fewer than three
    characters have no grams and pair with nothing.
    """
    items = materialize(items, "names")
    names = materialize(items.select("norm_name").distinct()
                        .withColumn("grams", trigram_set(F.col("norm_name")))
                        .withColumn("n", F.size("grams"))
                        .where(F.col("n") > 0)
                        .withColumn("node", F.monotonically_increasing_id()), "name-grams")
    t = threshold_tenths
    ga, gb = (names.select(F.col("node").alias(s), F.col("norm_name").alias(f"name_{s}"), F.col("grams").alias(f"g_{s}")) for s in "ab")
    sim = (F.size(F.array_intersect("g_a", "g_b")).cast("double")
           / F.size(F.array_union("g_a", "g_b")))
    verified = (candidate_names(names, t).join(ga, "a").join(gb, "b")
                .select("name_a", "name_b", sim.alias("similarity"))
                .where(F.col("similarity") * 10 >= t))
    ids_a = items.select(F.col("norm_name").alias("name_a"), F.col("id").alias("x"))
    ids_b = items.select(F.col("norm_name").alias("name_b"), F.col("id").alias("y"))
    across = verified.join(ids_a, "name_a").join(ids_b, "name_b").select("x", "y", "similarity")
    same = (items.join(names.select("norm_name"), "norm_name", "left_semi")
            .select("norm_name", F.col("id").alias("x"))
            .join(items.select("norm_name", F.col("id").alias("y")), "norm_name")
            .where(F.col("x") < F.col("y"))
            .select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(same).where(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                        "similarity").distinct()
