"""Hard negatives: rows of other labels that score nearly as high as a true match.

A multiway hyperplane tree divides the rows: at each node they go to the nearest
of several split points, and for each subtree the node keeps the range of
distances from every split point to the subtree's rows.  A search asks for the
best rows whose inner product with an anchor lies in a window.  With the
norms in a subtree, the window is an annulus around the anchor; where this
annulus can't meet one of the subtree's ranges, the whole subtree is skipped.
The leaves that remain are scored exactly, in whole numbers.

Each search first looks into the anchor's own leaf.  What it finds there narrows
the window for all others.  Rows and anchors travel in blocks of bounded size
that meet by leaf.  Where ranges exclude little, as for directions without any
clusters, the work is that of comparing all anchors with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sinks.writers import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score that a hard negative reaches
ARITY = 8  # split points of a node
LEVELS = 2
SAMPLE = 20_000  # rows, about, from which the split points are chosen
ROWS = 4096  # rows of a leaf that are scored at once
ANCHORS = 512  # searches that are compared with them at once
EXACT = 1 << 53  # inner products below it are exact in double precision

VECTOR = "node BIGINT, vec_id BIGINT, label BIGINT, vector ARRAY<INT>"
FOUND = "node BIGINT, slot INT, score BIGINT, other BIGINT, other_id BIGINT"


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1).astype(np.float64)


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances between the rows of ``x`` (n x d) and of ``points`` (n x m x d, or m x d for all)."""
    products = np.einsum("nd,nmd->nm", x, points) if points.ndim == 3 else x @ points.T
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (points ** 2).sum(-1) - 2 * products, 0))


class SplitTree:
    """Split points by level, each ``nodes x ARITY x d``; child ``j`` of node ``i`` is node ``i * ARITY + j`` of the next level."""

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        parts, parents = [sample], sample[:1]
        for _ in range(LEVELS):
            # Nodes that no row of the sample reaches repeat their parent's point.
            points = np.stack([far_apart(p if len(p) else parent[None]) for p, parent in zip(parts, parents, strict=True)])
            self.points.append(points)
            children = [distances(p, q).argmin(1) for p, q in zip(parts, points, strict=True)]
            parts = [p[c == j] for p, c in zip(parts, children, strict=True) for j in range(ARITY)]
            parents = points.reshape(-1, sample.shape[1])
        self.low = self.high = self.norms = None

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(leaf, distances to the split points passed on the way) of each row."""
        node, reach = np.zeros(len(x), dtype=np.int64), []
        for points in self.points:
            reach.append(distances(x, points[node]))
            node = node * ARITY + reach[-1].argmin(1)
        return node, np.concatenate(reach, axis=1)

    def learn_ranges(self, leaves: DataFrame) -> None:
        """Keep the ranges of ``leaves`` (``leaf``, ``pos``, ``low``, ``high`` of distances, ``least`` and ``most`` squared norm)."""
        count = ARITY ** LEVELS
        low, high = np.full((count, LEVELS * ARITY), np.inf), np.full((count, LEVELS * ARITY), -np.inf)
        norms = np.stack([np.full(count, np.inf), np.full(count, -np.inf)])
        for r in leaves.collect():  # one row per leaf and split point
            low[r.leaf, r.pos], high[r.leaf, r.pos], norms[:, r.leaf] = r.low, r.high, (r.least, r.most)
        self.low, self.high, self.norms = [], [], []
        for level in range(LEVELS):
            within = (ARITY ** (level + 1), -1)
            own = slice(level * ARITY, (level + 1) * ARITY)
            self.low.append(low[:, own].reshape(*within, ARITY).min(1))
            self.high.append(high[:, own].reshape(*within, ARITY).max(1))
            self.norms.append((norms[0].reshape(within).min(1), norms[1].reshape(within).max(1)))

    def leaves_to_visit(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (n x leaves) may hold rows whose inner product with ``x`` lies between ``low`` and ``high``."""
        alive = np.ones((len(x), 1), dtype=bool)
        own = (x ** 2).sum(1)[:, None]
        for points, near, far, (least, most) in zip(self.points, self.low, self.high, self.norms, strict=True):
            filled = most >= 0
            inner = np.sqrt(np.maximum(own + np.where(filled, least, 0) - 2 * high[:, None], 0))[:, :, None]
            outer = np.sqrt(np.maximum(own + np.where(filled, most, 0) - 2 * low[:, None], 0))[:, :, None]
            to_points = distances(x, points.reshape(-1, x.shape[1])).reshape(len(x), -1, ARITY).repeat(ARITY, axis=1)
            slack = 1e-6 * (1 + to_points + outer)  # for rounding
            meets = (near <= to_points + outer + slack) & (far >= np.maximum(to_points - outer, inner - to_points) - slack)
            alive = alive.repeat(ARITY, axis=1) & filled & meets.all(2)
        return alive


def far_apart(rows: np.ndarray) -> np.ndarray:
    """``ARITY`` rows far from each other, out of three times as many; short supply repeats some."""
    rows = rows[:3 * ARITY]
    chosen = [0]
    while len(chosen) < ARITY:
        chosen.append(int(distances(rows, rows[chosen]).min(1).argmax()))
    return rows[chosen]


def whole_vectors(vectors: DataFrame, anchors: Column, scale: int) -> DataFrame:
    """Usable rows as whole numbers, numbered, with the flag ``anchor``; shorter vectors end in zeros."""
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = vectors.where(F.col("label").isNotNull() & F.forall("embedding", fine)).select(
        "vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("x"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    longest = max(usable.agg(F.max(F.size("x"))).first()[0] or 0, 1)
    whole = F.transform("x", lambda v: F.floor(v * scale))
    norm = F.aggregate(whole, F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    checked = F.when(norm < EXACT, whole.cast("array<int>")).otherwise(
        F.raise_error(F.lit("a vector is too long for exact scores")).cast("array<int>"))
    return materialize(usable.select(
        F.monotonically_increasing_id().alias("node"), "vec_id", "label", "anchor",
        F.concat(checked, F.array_repeat(F.lit(0), F.lit(longest) - F.size("x"))).alias("vector")), "vectors")


def score_units(units: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The first ``keep`` finds of each search within each unit (``searches`` and ``rows`` that meet)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for searches, rows in zip(batch.column(0), batch.column(1), strict=True):
                a, x = searches.values, rows.values
                node, slot, label, low, high = (a.field(c).to_numpy() for c in ("node", "slot", "label", "low", "high"))
                other, ids, labels = (x.field(c).to_numpy(zero_copy_only=False) for c in ("node", "order", "label"))
                scores = matrix(a.field("vector"), len(a)) @ matrix(x.field("vector"), len(x)).T
                i, j = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]) & ((label[:, None] == labels) == same_label)
                                  & (node[:, None] != other))
                order = np.lexsort((other[j], ids[j], -scores[i, j], i))
                i, j = i[order], j[order]
                first = np.arange(len(i)) - np.searchsorted(i, i) < keep
                i, j = i[first], j[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (node[i], slot[i], scores[i, j].astype(np.int64), other[j], ids[j])],
                    names=["node", "slot", "score", "other", "other_id"])

    return units.select("searches", "rows").mapInArrow(score, FOUND)


def first_finds(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` finds of each search with their ``rank``."""
    order = Window.partitionBy("node", "slot").orderBy(F.desc("score"), "other_id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def search_windows(searches: DataFrame, blocks: DataFrame, tree: SplitTree, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of each search (``node``, ``slot``, ``label``, ``vector``, ``leaf``, ``low``, ``high``)."""
    chunks = searches.count() // ANCHORS + 1

    def scored(visits: DataFrame) -> DataFrame:
        packed = (visits.groupBy("leaf", F.pmod(F.xxhash64("node", "slot"), F.lit(chunks)).alias("chunk"))
                  .agg(F.collect_list(F.struct("node", "slot", "label", "vector", "low", "high")).alias("searches")))
        return score_units(packed.join(blocks, "leaf"), same_label, keep)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ANCHORS):
                part = batch.slice(at, ANCHORS)
                low, high, home = (part.column(c).to_numpy() for c in ("low", "high", "leaf"))
                alive = tree.leaves_to_visit(matrix(part.column("vector"), len(part)), low, high)
                alive[np.arange(len(part)), home] = False
                i, leaf = np.nonzero(alive)
                columns = {c: part.column(c).take(pa.array(i)) for c in part.schema.names} | {"leaf": pa.array(leaf)}
                yield pa.RecordBatch.from_pydict(columns)

    at_home = materialize(first_finds(scored(searches), keep), "home-finds")
    bar = at_home.where(F.col("rank") == keep).select("node", "slot", F.col("score").alias("bar"))
    narrowed = searches.join(bar, ["node", "slot"], "left").withColumn("low", F.greatest("low", F.coalesce("bar", "low"))).drop("bar")
    elsewhere = scored(narrowed.mapInArrow(visit, narrowed.schema))
    return materialize(first_finds(at_home.drop("rank").union(elsewhere), keep), "finds")


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``anchors`` holds.

    Components count as whole numbers, times ``scale`` and rounded down; a score
    is an inner product.  An anchor's positives are its best other rows of the
    same label.  For each, the best rows of other labels with ``least_percent``
    to 100 percent of the positive's score are returned: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  Ties go to the smaller id, null ids last.

    Rows with a null label or embedding, or with null or non-finite components,
    take no part.  Shorter vectors count as ending in zeros.  Repeated rows are
    rows of their own.  Vectors too long for exact scores are refused.
    """
    rows = whole_vectors(vectors, anchors, scale)
    sample = rows.where(F.pmod(F.xxhash64("node"), F.lit(max(rows.count(), 1))) < SAMPLE).select("vector").toArrow()
    tree = SplitTree(matrix(sample.column(0).combine_chunks(), len(sample)) if len(sample) else np.zeros((1, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = matrix(part.column("vector"), len(part))
                leaf, reach = tree.place(x)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(leaf), pa.array(list(reach), pa.list_(pa.float64())), pa.array((x ** 2).sum(1))],
                    names=[*part.schema.names, "leaf", "reach", "norm"])

    placed = materialize(rows.mapInArrow(place, VECTOR.replace("vector", "anchor BOOLEAN, vector") + ", leaf BIGINT, reach ARRAY<DOUBLE>, norm DOUBLE"), "leaves")
    tree.learn_ranges(placed.select("leaf", "norm", F.posexplode("reach")).groupBy("leaf", "pos").agg(
        F.min("col").alias("low"), F.max("col").alias("high"), F.min("norm").alias("least"), F.max("norm").alias("most")))
    sizes = placed.groupBy("leaf").agg((F.floor(F.count(F.lit(1)) / ROWS) + 1).alias("blocks"))
    order = F.coalesce("vec_id", F.lit((1 << 63) - 1)).alias("order")
    blocks = materialize(
        placed.join(F.broadcast(sizes), "leaf").groupBy("leaf", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("node", order, "label", "vector")).alias("rows")), "leaf-blocks")

    about = placed.where("anchor").select("node", "label", "vector", "leaf")
    matched = search_windows(about.withColumns({"slot": F.lit(0), "low": F.lit(-EXACT), "high": F.lit(EXACT)}), blocks, tree, True, positives)
    matched = matched.where("score >= 0").select("node", F.col("rank").alias("slot"), F.col("score").alias("high"), F.col("other").alias("match"))
    windows = materialize(about.join(matched, "node").withColumn(
        "low", F.expr(f"(high * {least_percent} + 99) div 100")), "windows")
    found = search_windows(windows.drop("match"), blocks, tree, False, negatives)

    named = lambda node, name: placed.select(F.col("node").alias(node), F.col("vec_id").alias(name))
    return (found.join(windows.select("node", "slot", "match", F.col("high").alias("positive_score")), ["node", "slot"])
            .join(named("node", "anchor_id"), "node").join(named("match", "positive_id"), "match").join(named("other", "negative_id"), "other")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
