"""Near-duplicate documents by weighted minwise hashing with darts.

A document is the multiset of its sequences of five words.  Every occurrence
of a sequence is a region of weight one into which hashed darts are thrown;
each dart hits one of the signature's coordinates at a hashed time, and a
coordinate keeps its earliest dart.  Two documents agree in a coordinate with
a probability equal to their weighted Jaccard similarity, and a document needs
about as many darts as the signature has coordinates, whatever its length.

Documents that agree in all coordinates of a band are candidates, and the exact
similarity of two candidates decides.  Most groups are found by pairing each
member of a band's bucket with the bucket's smallest and largest member: first
along one pair per document, then along those that still lead from one group
to another.  Where the other members of a bucket are then in different groups,
as in a family of documents with a long passage in common, all of them are
compared, block by block, and only the links that connect them are returned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5  # a pair of similarity 0.8 shares a band with probability 0.9999

CHUNK_BYTES = 1 << 18  # texts are hashed in groups of about this size
THROWS = 1 << 13  # darts thrown at once when few cells are left, as those of short texts need many each
BLOCK = 1 << 18  # cells of a bucket's documents that are compared at once
DOCUMENT = 256  # a document fills as much of a block as its cells and these, which bounds the number of short ones
COLUMNS = 1 << 12  # different cells counted by one matrix product
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def step(k: int) -> np.uint64:
    """The ``k``-th multiple of the multiplier, as a number to tell apart hashes of one value."""
    return np.uint64(k * int(MULTIPLIER) % (1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@functools.lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    return np.cumprod(np.full(n, MULTIPLIER), dtype=np.uint64), np.cumprod(np.full(n, inverse), dtype=np.uint64)


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts laid end to end in ``raw``, and the text each belongs to.

    ``ends`` has the end of each text.  Words are runs of bytes other than
    ASCII white space.
    """
    n = len(raw)
    first = np.zeros(n + 1, dtype=bool)
    first[ends] = first[0] = True
    word = (raw != 32) & (raw - np.uint8(9) > 4)
    starts = np.flatnonzero(word & (first[:-1] | np.concatenate(([True], ~word[:-1]))))
    stops = np.flatnonzero(word & (first[1:] | np.concatenate((~word[1:], [True])))) + 1
    forth, back = powers(max(CHUNK_BYTES, 1 << n.bit_length()))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES.take(raw) * forth[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(ends, starts, side="right")


def shingle_cells(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cell, text): a hash for each occurrence of each word sequence.

    The n-th occurrence of a sequence in one text equals the n-th in any other,
    so the share of common cells is the weighted Jaccard similarity.  A text of
    fewer than five words has one sequence, all its words.
    """
    words, owner = word_hashes(raw, ends)
    if not len(words):
        return words, owner
    count = np.bincount(owner, minlength=len(ends))
    stop = np.cumsum(count)[owner]
    place = np.arange(len(words))
    head = np.flatnonzero((place + SHINGLE_WORDS <= stop) | (place == stop - count[owner]))
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(min(SHINGLE_WORDS, len(words))):
        total[:len(words) - j] += np.where(place[j:] < stop[:len(words) - j], mix(words[j:] + step(j + 1)), np.uint64(0))
    total, owner = total[head], owner[head]
    # Equal sequences of one text lie side by side in this order.
    key = mix(total + owner.astype(np.uint64) * MULTIPLIER)
    order = np.argsort(key)
    key = key[order]
    again = np.flatnonzero(key[1:] == key[:-1]) + 1
    if len(again):
        run = np.cumsum(np.diff(again, prepend=-1) != 1)
        first = np.flatnonzero(np.diff(run, prepend=0))
        total[order[again]] += (np.arange(1, len(again) + 1) - first[run - 1]).astype(np.uint64) * MULTIPLIER
    return mix(total), owner


def dart_signatures(cells: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (texts x size) of the earliest dart per coordinate; all zero for texts without cells.

    A cell's darts arrive at random times with ``size`` of them per unit of
    time.  Those of one text are followed until each coordinate is hit.
    """
    signature = np.zeros((texts, size), dtype=np.uint64)
    weight = np.bincount(owner, minlength=texts)
    horizon = np.where(weight > 0, (np.log(size) + 4.0) / np.maximum(weight, 1), 0.0)
    open_ = weight > 0
    while open_.any():
        at = np.flatnonzero(open_[owner])
        source, who, time = cells[at], owner[at], np.zeros(len(at))
        thrown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        k = 1
        while len(source):
            width = max(1, THROWS // len(source))
            seed = mix(source + np.arange(k, k + width, dtype=np.uint64)[:, None] * MULTIPLIER)
            times = -np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / size
            times[0] += time
            for j in range(1, width):
                times[j] += times[j - 1]
            on = times < horizon[who]
            dart = mix(seed[on])
            thrown.append((np.broadcast_to(who, on.shape)[on] * size + (dart % np.uint64(size)).astype(np.int64), times[on], dart))
            more = np.flatnonzero(on[-1])
            source, who, time = source[more], who[more], times[-1, more]
            k += width
        slot, when, dart = (np.concatenate(x) for x in zip(*thrown, strict=True))
        earliest = np.full(texts * size, np.inf)
        np.minimum.at(earliest, slot, when)
        hit = np.flatnonzero(when == earliest[slot])
        found = np.zeros(texts * size, dtype=np.uint64)
        found[slot[hit]] = dart[hit] | np.uint64(1)
        found = found.reshape(texts, size)
        done = open_ & (found != 0).all(1)
        signature[done] = found[done]
        open_ &= ~done
        horizon = np.where(open_, horizon * 2, horizon)
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key per band from equal shares of the coordinates."""
    parts = signature.reshape(len(signature), bands, -1)
    key = np.zeros(parts.shape[:2], dtype=np.uint64)
    for j in range(parts.shape[2]):
        key = mix(key * MULTIPLIER + parts[:, :, j])
    return key.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, bands, size, cells) from (doc_id, text_key, text); ``size`` counts the cells."""
    for batch in batches:
        raws = [t.as_buffer() for t in batch.column(2)]
        start = 0
        while start < len(raws):
            stop, total = start, 0
            while stop < len(raws) and (stop == start or total + raws[stop].size <= CHUNK_BYTES):
                total += raws[stop].size
                stop += 1
            raw = np.frombuffer(b"".join(raws[start:stop]), dtype=np.uint8)
            ends = np.cumsum([r.size for r in raws[start:stop]])
            cells, owner = shingle_cells(raw, ends) if total else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            n = stop - start
            keys = band_keys(dart_signatures(cells, owner, n, BANDS * BAND_ROWS), BANDS)
            small = (cells >> np.uint64(32)).astype(np.uint32).view(np.int32)
            counts = np.bincount(owner, minlength=n)
            offsets = np.concatenate(([0], np.cumsum(counts)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, n), batch.column(1).slice(start, n),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
                pa.array(counts, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(small))],
                names=["doc_id", "text_key", "bands", "size", "cells"])
            start = stop


def _similar(pairs: DataFrame, cells: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose cells are similar enough."""
    common = F.size(F.array_intersect("cells_a", "cells_b"))
    return (pairs.join(cells.select(F.col("node").alias("a"), F.col("cells").alias("cells_a")), "a")
            .join(cells.select(F.col("node").alias("b"), F.col("cells").alias("cells_b")), "b")
            .where(common >= threshold * (F.size("cells_a") + F.size("cells_b") - common)).select("a", "b"))


def common_cells(cells: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many different cells each document of ``left`` has in common with each of ``right``."""
    held = np.unique(cells.astype(np.int64) << 32 | owner)
    column = np.cumsum(np.diff(held >> 32, prepend=held[:1] >> 32) != 0)
    shared = np.bincount(column)[column] > 1
    who, column = (held & 0xFFFFFFFF)[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        has = np.zeros((max(left.max(), right.max()) + 1, column[b - 1] + 1 - at), dtype=np.float32)
        has[who[a:b], column[a:b] - at] = 1
        common += has[left] @ has[right].T
    return common.astype(np.float64)


def connecting_links(unit: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that connect the similar documents of different groups in two blocks of a bucket, or in one."""
    node, group, low, high = (unit.column(c).to_numpy() for c in ("node", "group", "in_low", "in_high"))
    size = pc.list_value_length(unit.column("cells")).to_numpy()
    left, right = np.flatnonzero(low), np.flatnonzero(high)
    root = np.arange(len(node))
    i = j = root[:0]
    if len(left) and len(right):
        cells = pc.list_flatten(unit.column("cells")).to_numpy()
        common = common_cells(cells, np.repeat(root, size), left, right)
        near = common >= threshold * (size[left][:, None] + size[right] - common)
        i, j = np.nonzero(near & (group[left][:, None] != group[right]))
        i, j = left[i], right[j]
    while (root[i] != root[j]).any():
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        root = new[new]
    found = np.flatnonzero(root != np.arange(len(node)))
    return pa.table({"a": node[found], "b": node[root[found]]})


def _links_within_buckets(met: DataFrame, groups: DataFrame, cells: DataFrame, threshold: float) -> DataFrame:
    """Links between members of a bucket that are in different groups, other than its smallest and largest member.

    The documents of a bucket are dealt to blocks, those of a large group to
    blocks of their own, which are not compared with each other.
    """
    bucket = ["band", "key"]
    inner = materialize(
        met.where("n > 3 AND node <> low AND node <> high")
        .join(groups, "node", "left").select("node", *bucket, "weight", F.coalesce("component", "node").alias("group")), "buckets")
    blocks = (inner.groupBy(*bucket, "group").agg(F.sum("weight").alias("weight"))
              .groupBy(*bucket, F.when(F.col("weight") >= BLOCK, F.col("group")).otherwise(-1).alias("owner"))
              .agg(F.count(F.lit(1)).alias("groups"), F.ceil(F.sum("weight") / BLOCK).alias("n"))
              .groupBy(*bucket).agg(F.sum("groups").alias("groups"), F.map_from_entries(F.collect_list(F.struct("owner", "n"))).alias("blocks"))
              .where("groups > 1").drop("groups"))
    every = F.flatten(F.transform(F.map_entries("blocks"), lambda o: F.transform(
        F.sequence(F.lit(0).cast("bigint"), o["value"] - 1), lambda k: F.struct(o["key"].alias("owner"), k.alias("k")))))
    owner = F.when(F.map_contains_key("blocks", F.col("group")), F.col("group")).otherwise(F.lit(-1).cast("bigint"))
    own = F.struct("owner", F.pmod(F.xxhash64("node"), F.try_element_at("blocks", F.col("owner"))).alias("k"))
    # A merge join can be split where a bucket is large.
    units = (inner.join(blocks.hint("merge"), bucket).withColumn("owner", owner).withColumn("own", own)
             .withColumn("other", F.explode(F.filter(every, lambda o: (o["owner"] == -1) | (o["owner"] != F.col("owner")))))
             .select("node", "group", *bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own"))
    return (units.join(cells.select("node", "cells"), "node")
            .select(*bucket, "low", "high", "node", "group", (F.col("own") == F.col("low")).alias("in_low"),
                    (F.col("own") == F.col("high")).alias("in_high"), "cells")
            .groupBy(*bucket, "low", "high").applyInArrow(lambda unit: connecting_links(unit, threshold), "a BIGINT, b BIGINT"))


def rows_of_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``node`` is among ``nodes``.

    Rows can be wide, so they stay where they are: every task gets the nodes as
    one bit for each row number, in portions of 2^15.
    """
    bits = (nodes.select(F.shiftright("node", 15).alias("portion"), (F.col("node") % (1 << 15)).alias("place"))
            .repartition("portion").groupBy("portion").agg(F.bitmap_construct_agg("place").alias("bits")))
    place = F.col("node") % (1 << 15)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), (F.shiftright("node", 15) == F.col("portion")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def near_duplicate_groups(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, text_key, group_id, kept) for each document with at least one word.

    ``group_id`` is the smallest ``doc_id`` of the group, ``text_key`` the MD5
    of the text.  ``kept`` marks one row of each group.  Documents whose text
    is null or without words are left out: they duplicate nothing.  Repeated
    rows are copies of each other.  The bands are fitted to ``MIN_SIMILARITY``
    and would miss pairs below it, so a lower ``threshold`` is refused.
    """
    if not threshold >= MIN_SIMILARITY:
        raise ValueError(f"threshold must be at least {MIN_SIMILARITY}, not {threshold}")
    texts = docs.select("doc_id", F.md5("text").alias("text_key"), F.col("text").cast("string")).where("text IS NOT NULL")
    rows = materialize(
        texts.mapInArrow(_sketches, "doc_id BIGINT, text_key STRING, bands ARRAY<BIGINT>, size INT, cells ARRAY<INT>")
        .where("size > 0").withColumn("row", F.monotonically_increasing_id()), "sketches")
    nodes = materialize(rows.groupBy("text_key").agg(F.min("row").alias("node")), "texts")
    sketches = rows.withColumnRenamed("row", "node")

    members = materialize(rows_of_nodes(sketches.select("node", "size", "bands"), nodes).select(
        "node", (F.col("size") + DOCUMENT).alias("weight"), F.posexplode("bands").alias("band", "key")), "bands")
    ends = (members.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
            .where("low < high"))
    # Most texts meet no other, so that all later steps read much less than the sketches.
    met = materialize(members.join(ends, ["band", "key"]), "met")
    cells = materialize(rows_of_nodes(sketches.select("node", "cells"), met), "cells")
    pairs = materialize(
        met.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    first = materialize(_similar(pairs.groupBy("a").agg(F.min("b").alias("b")), cells, threshold), "links")
    reached = materialize(connected_components(first), "groups")
    group = lambda side: reached.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    apart = (pairs.join(group("a"), "a", "left").join(group("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    links = first.union(materialize(_similar(apart, cells, threshold), "links"))
    reached = materialize(connected_components(links), "groups")
    rest = materialize(_links_within_buckets(met, reached, cells, threshold), "links")
    if not rest.isEmpty():
        reached = connected_components(links.union(rest))
    groups = materialize(
        nodes.join(reached, "node", "left")
        .select("text_key", F.coalesce("component", "node").alias("component")), "groups")
    placed = rows.select("doc_id", "text_key", "row").join(groups, "text_key")
    # Written before the join, so that adaptive execution can split a large group there.
    best = materialize(placed.groupBy("component").agg(
        F.min("doc_id").alias("group_id"),
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("best")), "best")
    return placed.join(best, "component").select(
        "doc_id", "text_key", "group_id", (F.col("row") == F.col("best.row")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, group_id, kept) for every document; one without words is its own group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return (near_duplicate_groups(docs).select("doc_id", "group_id", "kept")
            .union(wordless.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns as they were."""
    kept = near_duplicate_groups(docs, threshold).where("kept").select(
        F.xxhash64("doc_id", "text_key").alias("_half"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = docs.withColumns({"_text_key": F.md5("text"), "_place": F.monotonically_increasing_id()})
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = (keyed.where(worded)
            .join(kept, (F.xxhash64("doc_id", "_text_key") == F.col("_half"))
                  & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
            .drop("_half", "_id", "_key"))
    return once.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns).union(docs.where(~worded))
