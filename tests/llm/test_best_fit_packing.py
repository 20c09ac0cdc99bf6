"""Packing of whole documents: token ids, places and the number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.best_fit_packing import best_fit, pack_lengths, pack_whole_documents
from shelfwise.llm.word_tokens import WordTokenizer


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_those_of_the_tokenizers_library():
    draw = random.Random(3)
    # Made-up, deliberately odd parts of texts.
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'s", "'LL", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "Σ", "ΑΣ",
             "İ", "ß", "é", "̸", "½", "٣", "23", "Word", "!?", "_", "😀", "\0", "中文", "A", "ǅ", "​", "unbelievably"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(5000)] + ["", None, "ab" * 20_000]
    plain = Tokenizer.from_file(tokenizer_path())
    for text, ids in zip(texts, WordTokenizer(tokenizer_path()).encode(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)
    with pytest.raises(ValueError, match="no lower-casing"):
        WordTokenizer(tokenizer_path("byte_bpe_50k.json"))


def test_best_fit_takes_the_tightest_place():
    places, offsets, fill = best_fit(np.array([6, 7, 3, 4, 10, 1]), 10)
    assert places.tolist() == [0, 1, 1, 0, 2, 3] and offsets.tolist() == [0, 0, 7, 6, 0, 0]
    assert fill.tolist() == [10, 10, 10, 10, 10, 1]


def bins_of(rows) -> dict[int, list[tuple[int, int]]]:
    bins = defaultdict(list)
    for r in rows:
        bins[r.bin].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    return bins


@pytest.mark.parametrize("shape", ["mixed", "large", "equal"])
def test_levels_of_groups_pack_as_well_as_one(spark, shape):
    draw = random.Random(6)
    lengths = [{"mixed": draw.randrange(1, 100), "large": draw.randrange(51, 100), "equal": 34}[shape] for _ in range(6000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item BIGINT, length BIGINT")
    bins = bins_of(pack_lengths(items, 100, group=500).join(items, "item").collect())
    assert sorted(n for places in bins.values() for _, n in places) == sorted(lengths)
    _, _, fill = best_fit(np.array(sorted(lengths, reverse=True)), 100)
    best = sum(n / f for n, f in zip(sorted(lengths, reverse=True), fill.tolist(), strict=True))
    assert len(bins) <= best * 1.02 + 1


def test_documents_are_packed_whole(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["stock", "folder", "price", "unit"], k=draw.choice([3, 40, 700, 2500]))) for _ in range(60)]
    texts += [None, "", "", "word " * 9000, texts[0], "word " * 4095]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, bin STRING, item INT")
    rows = pack_whole_documents(docs, tokenizer_path(), keep_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    expected = []
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(i if i % 9 else -1, k, at, ids[at:at + 4096]) for k, at in enumerate(range(0, len(ids), 4096))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.ids) for r in rows) == sorted(expected)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in rows)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    assert all(o == sum(n for _, n in sorted(p)[:k]) for p in held.values() for k, (o, _) in enumerate(sorted(p)))
    fewest = max(sum(r.length for r in rows) / 4096, sum(r.length > 2048 for r in rows))
    assert max(sum(n for _, n in p) for p in held.values()) == 4096 and len(held) <= fewest + 2
    assert pack_whole_documents(docs.limit(0), tokenizer_path()).count() == 0
