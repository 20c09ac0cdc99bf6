"""Packing tokenized documents into training sequences by harmonic classes.

Documents are cut into full sequences and, for the rest, into pieces of a
half, a quarter, an eighth and a sixteenth of a sequence and one shorter tail.
A piece belongs to the class ``k`` of which ``k`` fit into a sequence, and
every sequence of a class takes exactly ``k`` pieces, so it is known from a
piece's number within its class alone where it goes.  Classes are numbered in
independent buckets.  What is left over at the end of each class, less than
one sequence per class, is packed together, longest first.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

CAPACITY = 2048
END_ID = 1  # closes every document
SMALLEST_CUT = 16  # the shortest regular piece is this part of a sequence
PORTION = 500  # texts that are tokenized at once
BUCKETS = 64  # for up to a million pieces; grows with their number

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its ``tokenizer.json``.

    The vocabulary writes bytes as printable characters: printable Latin-1
    bytes as themselves, the others in order from U+0100.  Ids follow the order
    of merges, so they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut_lengths(total: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document with ``total`` ids."""
    pieces = [capacity] * (total // capacity)
    rest, part = total % capacity, capacity // 2
    while rest and part >= capacity // SMALLEST_CUT:
        if rest >= part:
            pieces.append(part)
            rest -= part
        part //= 2
    return pieces + [rest] * (rest > 0)


def cut_texts(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of (doc_id, text) rows, ``PORTION`` texts at a time, so that few ids are held at once."""
    encoding = load_tokenizer(tokenizer)
    special = encoding.special_tokens_set
    for batch in (b.slice(at, PORTION) for b in batches for at in range(0, b.num_rows, PORTION)):
        owner, rows, ids_of = [], [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special=special), END_ID).astype("<u4")
            start = 0
            for n in cut_lengths(len(ids), capacity):
                part = ids[start:start + n]
                owner.append(i)
                rows.append((start, n, zlib.crc32(part.tobytes()), len(ids)))
                if keep_ids:
                    ids_of.append(part.astype(np.int32))
                start += n
        columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns)]
            + ([pa.array(ids_of, pa.list_(pa.int32()))] if keep_ids else []),
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens[, ids]) of all pieces of all documents.

    A null text counts as empty; an empty text has the closing id alone.
    """

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: cut_texts(batches, tokenizer, capacity, keep_ids),
        "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT" + ", ids ARRAY<INT>" * keep_ids)


def fit_longest_first(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each length: longest first, each into the first sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.full(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable"):
        at = int(np.argmax(room >= lengths[i]))
        sequence[i], offset[i] = at, capacity - room[at]
        room[at] -= lengths[i]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Places of all pieces: the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled from offset 0 without gaps.  At
    most ``capacity`` leftovers per class are packed by one task.  With
    ``keep_ids`` the ids lie aside until all pieces have their places.
    """
    pieces = token_pieces(docs, tokenizer, capacity, keep_ids)
    if keep_ids:
        with_ids = materialize(pieces.withColumn("piece", F.monotonically_increasing_id()), "piece-ids", compression="zstd")
        pieces = with_ids.drop("ids")
    pieces = pieces.withColumn("_class", F.floor(F.lit(capacity) / F.col("length")))
    pieces = pieces if keep_ids else materialize(pieces, "pieces")
    buckets = BUCKETS * (1 + pieces.count() // 1_000_000)
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    counts = materialize(pieces.groupBy("_class", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    classes = counts.groupBy("_class").agg(F.floor(F.sum("_n") / F.col("_class")).alias("_full")).withColumn(
        "_first", F.sum("_full").over(Window.orderBy("_class")) - F.col("_full"))
    earlier = Window.partitionBy("_class").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
                         .join(classes, "_class"), "piece-starts")
    within = Window.partitionBy("_class", "_bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    numbered = pieces.join(starts, ["_class", "_bucket"]).withColumn(
        "_turn", F.floor((F.col("_start") + F.row_number().over(within) - 1) / F.col("_class")))
    numbered = materialize(numbered.drop("_start", "_bucket"), "numbered-pieces")

    columns = [c for c in pieces.columns if not c.startswith("_")]
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    regular = numbered.where("_turn < _full").withColumn("sequence_id", F.col("_first") + F.col("_turn"))
    alone = regular.where("_class = 1").withColumn("offset", F.lit(0).cast("bigint"))
    shared = regular.where("_class > 1").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    used = classes.agg(F.sum("_full")).first()[0] or 0

    def pack_rest(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False)
        sequence, offset = fit_longest_first(rest["length"].to_numpy(), capacity)
        return rest.assign(sequence_id=sequence + used, offset=offset)

    rest = numbered.where("_turn >= _full").select(*columns)
    schema = rest.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    placed = [*columns, "sequence_id", "offset"]
    places = alone.select(*placed).union(shared.select(*placed)).union(
        rest.groupBy().applyInPandas(pack_rest, schema))
    return places.join(with_ids.select("piece", "ids"), "piece").drop("piece") if keep_ids else places


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
