"""Packing whole documents into training sequences by hierarchical best fit.

Documents are dealt to groups of bounded size, and each group packs its own by
best fit, longest first.  Nearly full sequences are finished.  The others go
on as single items of the length that they hold: neighbouring groups merge
theirs and pack them again, level by level, until one group is left or hardly
any sequence can still be joined with another.

Only documents longer than a sequence are cut.  Groups see (item, length)
rows alone; pieces meet their places in one join at the end.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.word_tokens import WordTokenizer
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

CAPACITY = 4096
END_ID = 1  # closes every document
GROUP = 100_000  # items that one task packs
NEARLY_FULL = 1 - 1 / 256  # sequences this full are finished


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of all documents, cut only where they exceed ``capacity``.

    A null text counts as empty; an empty text has the closing id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            owner, rows, ids_of = [], [], []
            for i, ids in enumerate(words.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    owner.append(i)
                    rows.append((piece, start, len(part), zlib.crc32(part.tobytes())))
                    if keep_ids:
                        ids_of.append(part.astype(np.int32))
            piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)] + ([pa.array(ids_of, pa.list_(pa.int32()))] if keep_ids else []),
                names=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT" + ", ids ARRAY<INT>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset, fill of the bin) of each length, taken in the given order.

    Each goes where it leaves the least room.  Bins lie in stacks by their
    room, and the bits of one number tell which stacks hold any.
    """
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, fill = 0, []
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        places[i], offsets[i] = at, fill[at]
        fill[at] += length
        stacks[room - length].append(at)
        rooms |= 1 << (room - length)
    return places, offsets, np.array(fill, dtype=np.int64)[places]


def pack_lengths(items: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """(item, bin, offset) for each row of ``items`` (``item``, a distinct number, and ``length``).

    A bin is named by its first item.  Where groups hold so many sequences that
    no other completes, merging ends: each of these is more than half full.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "item"], ascending=[False, True])
        places, offsets, fill = best_fit(rows["length"].to_numpy(), capacity)
        item = rows["item"].to_numpy()
        first = item[offsets == 0][np.argsort(places[offsets == 0])]
        return pd.DataFrame({"item": item, "bin": first[places], "offset": offsets, "fill": fill, "part": rows["part"]})

    groups = items.count() // group + 1
    rows = items.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(groups)))
    levels = []
    while True:
        packed = materialize(rows.select("item", "length", "part").groupBy("part").applyInPandas(
            fit, "item BIGINT, bin BIGINT, offset BIGINT, fill BIGINT, part BIGINT"), "bins")
        levels.append(packed)
        underfull = packed.where((F.col("offset") == 0) & (F.col("fill") < capacity * NEARLY_FULL))
        merged = underfull.count() // group + 1
        if groups == 1 or merged > groups / 2:
            break
        rows = underfull.select("item", F.col("fill").alias("length"), F.floor(F.col("part") * merged / groups).alias("part"))
        groups = merged

    placed = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):  # a bin that became an item moves along with its own bin
        moved = placed.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), F.col("offset").alias("shift"))
        placed = level.join(moved, "bin", "left").select(
            "item", F.coalesce("outer", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return placed


def pack_whole_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Places of all pieces: the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    Each sequence is filled from offset 0 without gaps.  Repeated rows and null
    ids are documents of their own.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, keep_ids).withColumn("item", F.monotonically_increasing_id()), "pieces")
    columns = [c for c in pieces.columns if c != "item"]
    full = pieces.where(F.col("length") == capacity).select(*columns, F.col("item").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    partial = pieces.where(F.col("length") < capacity)
    return full.union(partial.join(pack_lengths(partial.select("item", "length"), capacity), "item")
                      .select(*columns, F.col("bin").alias("sequence_id"), "offset"))


def packed_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack_whole_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
