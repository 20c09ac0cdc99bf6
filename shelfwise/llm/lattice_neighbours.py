"""Near-duplicate embeddings by hashing to E8 lattice cells.

Each vector is scaled to length one, projected to eight dimensions by several
random rotations and decoded to the nearest point of the E8 lattice.  Vectors
at a small angle fall into one cell, or one's cell is among the neighbours of
the other's point, in nearly every projection.  Vectors that meet are compared
by their cosine in double precision.

Equal vectors are compared once.  A cell with many members is split into
blocks, each pair of which is one unit of work.  A pair that meets in several
places counts at the first only, so the links need not be gathered: each unit
returns its vectors' numbers of links and a few edges that connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

MIN_COSINE = 0.98
TABLES = 8
PROBES = 2  # neighbouring cells searched besides a vector's own
CELL = 0.15  # lattice scale; at cosine 0.98 a projected difference is about half of it
MATRIX = 64  # larger groups are compared by one matrix product
BLOCK = 1000  # vectors of a cell that are compared at once


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps from a cell to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate([pairs, signs[(signs < 0).sum(1) % 2 == 0] / 2])


NEIGHBOURS = minimal_vectors()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of ``x`` (n x 8)."""

    def even(y: np.ndarray) -> np.ndarray:
        """Nearest integer points with an even sum: round, and turn the worst rounding if the sum is odd."""
        p = np.round(y)
        odd = np.flatnonzero(p.sum(1) % 2 != 0)
        worst = np.abs(y[odd] - p[odd]).argmax(1)
        p[odd, worst] += np.where(y[odd, worst] >= p[odd, worst], 1, -1)
        return p

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells_of(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = CELL) -> np.ndarray:
    """Cell numbers (n x tables x (1 + probes)) of unit vectors: the own cell, then the nearest neighbours."""
    n, d = unit.shape
    mixer = np.random.default_rng(8).integers(1, 1 << 62, 8) * 2 + 1
    cells = np.zeros((n, tables, 1 + probes), dtype=np.int64)
    for t in range(tables):
        turn = np.linalg.qr(np.random.default_rng([d, t]).normal(size=(max(d, 8), 8)))[0][:d]
        x = unit @ turn / scale
        own = nearest_point(x)
        closest = np.argsort(-((x - own) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[closest]], axis=1)
        cells[:, t] = ((points * 2).astype(np.int64) * mixer).sum(2)
    return cells


def first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(table, cell) at which pairs first meet; ``a`` and ``b`` hold their cells, smaller node first."""
    same = a[:, :, 0] == b[:, :, 0]
    into_a = (a[:, :, :1] == b[:, :, 1:]).any(2)
    into_b = (b[:, :, :1] == a[:, :, 1:]).any(2)
    table = (same | into_a | into_b).argmax(1)
    row = np.arange(len(a))
    return table, np.where((same | into_a)[row, table], a[row, table, 0], b[row, table, 0])


def pairs_to_compare(start: np.ndarray, stop: np.ndarray, x: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (i, j) of the units ``start:stop``: all of small units, similar ones of large units."""
    size = stop - start
    rows = np.concatenate([np.arange(a, b) for a, b in zip(start[size <= MATRIX], stop[size <= MATRIX], strict=True)] or [start[:0]])
    left = np.repeat(stop[size <= MATRIX], size[size <= MATRIX]) - rows - 1
    for at in range(0, len(rows), 2000):
        n = left[at:at + 2000]
        i = np.repeat(rows[at:at + 2000], n)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
    for a, b in zip(start[size > MATRIX], stop[size > MATRIX], strict=True):
        i, j = np.nonzero(np.triu(x[a:b] @ x[a:b].T >= min_cosine - 1e-9, 1))
        yield i + a, j + a


def compare_units(rows: pd.DataFrame, start: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """Link counts and connecting edges of whole units: columns ``node``, ``links``, ``other``.

    The units follow each other in ``rows``, each beginning at one of ``start``.
    """
    x = np.stack(rows["vector"]).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cells = np.stack(rows["cells"]).reshape(len(rows), -1, 1 + PROBES)
    node, home, part, weight = (rows[c].to_numpy() for c in ("node", "home", "part", "weight"))
    table, cell, whole = rows["table"].to_numpy(), rows["cell"].to_numpy(), (rows["low"] == rows["high"]).to_numpy()
    links, root, edges = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), []
    for i, j in pairs_to_compare(start, np.append(start[1:], len(rows)), x, min_cosine):
        met = (home[i] | home[j]) & (whole[i] | (part[i] != part[j])) & (node[i] != node[j])
        i, j = i[met], j[met]
        near = np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine
        i, j = i[near], j[near]
        i, j = np.where(node[i] < node[j], i, j), np.where(node[i] < node[j], j, i)
        if len(i):
            first_table, first_cell = first_meeting(cells[i], cells[j])
            here = (first_table == table[i]) & (first_cell == cell[i])
            i, j = i[here], j[here]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            edges.append((i, j))
    if edges:
        i, j = (np.concatenate(e) for e in zip(*edges, strict=True))
        while True:
            new = root.copy()
            np.minimum.at(new, i, root[j])
            np.minimum.at(new, j, root[i])
            new = new[new]
            if (new == root).all():
                break
            root = new
    found = links > 0
    return pd.DataFrame({"node": node[found], "links": links[found], "other": node[root[found]]})


UNIT = ["label", "size", "table", "cell", "low", "high"]


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link with others of the same label and length.  Null labels and
    vectors that are null, zero or hold null or non-finite parts link with
    nothing.  Repeated rows are vectors of their own.  The cells are fitted to
    ``MIN_COSINE`` and would miss pairs below it, so a lower ``min_cosine`` is refused.
    """
    if not min_cosine >= MIN_COSINE:
        raise ValueError(f"min_cosine must be at least {MIN_COSINE}, not {min_cosine}")
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = (F.col("label").isNotNull() & F.forall("embedding", fine)
              & F.exists("embedding", lambda v: v != 0))
    marked = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = materialize(
        marked.where("usable").groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                x = np.stack(part["vector"]).astype(np.float64)
                yield part.assign(cells=list(cells_of(x / np.linalg.norm(x, axis=1, keepdims=True)).reshape(len(x), -1)))

    cells = materialize(
        nodes.select("node", "label", "weight", F.col("embedding").alias("vector"))
        .mapInPandas(hashed, "node BIGINT, label INT, weight BIGINT, vector ARRAY<FLOAT>, cells ARRAY<BIGINT>"), "cells")
    visits = cells.select("node", "label", F.size("vector").alias("size"), F.posexplode("cells").alias("place", "cell")).select(
        "node", "label", "size", F.floor(F.col("place") / (1 + PROBES)).cast("int").alias("table"), "cell",
        (F.col("place") % (1 + PROBES) == 0).alias("home"))
    place = ["label", "size", "table", "cell"]
    full = visits.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("lived_in")).where("n > 1 AND lived_in")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    units = (visits.join(full, place).withColumn("blocks", blocks)
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", *place, "home", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None  # the unit that may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            keys = rows[UNIT]
            start = np.flatnonzero((keys != keys.shift()).any(axis=1))
            if len(start) > 1:
                yield compare_units(rows.iloc[:start[-1]], start[:-1], min_cosine)
            held = rows.iloc[start[-1]:]
        if held is not None:
            yield compare_units(held, np.array([0]), min_cosine)

    found = materialize(
        units.join(cells.select("node", "weight", "vector", "cells"), "node")
        .repartition(*UNIT).sortWithinPartitions(*UNIT)
        .mapInPandas(compare, "node BIGINT, links BIGINT, other BIGINT"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(smallest, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    linked = marked.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("NOT usable").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all rows of the ``embeddings`` table."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
