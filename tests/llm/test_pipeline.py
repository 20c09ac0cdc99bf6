"""The corpus pipeline from documents to token ids, on small made-up tables."""

from __future__ import annotations

import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm.packing import default_tokenizer

SCHEMA = ("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, size STRING, target STRING, "
          "copies STRING, replaced STRING")
OWN = ("own score", "own size", "own target", "own copies", "own replaced")


def save(spark, folder, docs, labels):
    rows = [(i, t, "en", s, len(t or ""), *OWN) for i, t, s in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents():
    # Made-up texts and an invented person; copies, empty and missing texts among them.
    texts = [f"report {i} by Mr. John Smith on " + " ".join(f"topic{i}w{k}" for k in range(12)) for i in range(30)]
    return [(i, t, "ab"[i % 2]) for i, t in enumerate([*texts, texts[0], "", None])]


def test_stages_keep_callers_columns_and_lose_nothing_without_labels(spark, tmp_path, documents):
    root = save(spark, tmp_path, documents, [])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and {tuple(r)[5:] for r in kept.collect()} == {OWN}
        counts.append(kept.count())
    assert counts[:3] == [33, 32, 33]


def test_result_holds_the_token_ids_and_follows_the_key(spark, tmp_path, documents):
    root = save(spark, tmp_path, documents, [])
    tokenizer = Tokenizer.from_file(default_tokenizer())

    def texts(key: str) -> set[str]:
        pieces = corpus_pipeline.run(spark, root, key).collect()
        assert all(len(r.ids) == r.length for r in pieces)
        parts = {}
        for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
            parts.setdefault(r.doc_id, {})[r.start] = r.ids
        return {tokenizer.decode([i for ids in p.values() for i in ids][:-1]) for p in parts.values()}

    one = texts("one")
    assert one == texts("one") != texts("two") and not any("Smith" in t for t in one)
    assert len({re.search(r"by Mr\. (\w+ \w+) on", t)[1] for t in one if t}) == 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [], [])).count() == 0
