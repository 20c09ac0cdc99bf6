"""Near duplicates of texts and vectors against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import near_duplicates
from shelfwise.llm.lattice_neighbours import nearest_point, similar_vectors


def groups_of(n: int, links: list[tuple[int, int]]) -> list[int]:
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(x: Counter, y: Counter) -> float:
    return sum((x & y).values()) / sum((x | y).values())


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for size in (3, 40, 120, 400):
        for _ in range(8):
            base = [draw.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (1, 1, 2, size // 10):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(size)] = draw.choice(words)
                texts.append(" ".join(copy))
    texts += texts[:5]
    counts = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(counts[i], counts[j]) >= 0.8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.group_id for r in found] == groups_of(len(texts), links)
    assert sum(r.kept for r in found) == len({r.group_id for r in found})


def test_dropping_near_duplicates_keeps_columns_and_odd_rows(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "a b c d e f g", None), (2, "a b c d e f g", None), (None, None, "y"), (3, "", "z"),
            (None, "other words here", "y"), (None, "other words here", "y")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, node STRING")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    texts = [" ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(60, 360))]
    raw = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    cells, owner = near_duplicates.shingle_cells(raw, np.cumsum([len(t) for t in texts]))
    signature = near_duplicates.dart_signatures(cells, owner, 2, 4000)
    assert abs((signature[0] == signature[1]).mean() - similarity(*map(shingles, texts))) < 0.04


def test_near_duplicates_within_a_family_with_a_shared_template(spark):
    # Made-up texts: all of them are about 0.7 alike, and two of each three are near duplicates.
    draw = random.Random(9)
    template = [f"w{i}" for i in range(404)]

    def edited(words: list[str], edits: int) -> list[str]:
        copy = list(words)
        for at in draw.sample(range(len(words)), edits):
            copy[at] = f"x{draw.random()}"
        return copy

    texts = []
    for _ in range(80):
        one = edited(template, 6)
        texts += [one, edited(one, 7), edited(template, 6)]
    draw.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    counts = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(counts[i], counts[j]) >= near_duplicates.MIN_SIMILARITY]
    assert len(links) >= 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == groups_of(len(texts), links)


def test_texts_that_meet_no_other_are_left_out_of_comparisons(spark, monkeypatch):
    compared = []
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, cells, threshold: compared.append(cells.count()) or similar(pairs, cells, threshold))
    texts = [" ".join(f"w{i}_{j}" for j in range(60)) for i in range(30)]
    texts.append(texts[0] + " end")
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
    assert {r.doc_id: r.group_id for r in found.collect()} == {i: i % 30 for i in range(31)}
    assert compared == [2, 2]


def test_sketches_are_not_shuffled_to_find_those_needed(spark, monkeypatch):
    plans = {}
    write = near_duplicates.materialize

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(near_duplicates, "materialize", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, "a b"), (2, "a b c"), (3, "a b")], "doc_id BIGINT, text STRING"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(node" not in plans["bands"] + plans["cells"]


def test_rows_of_nodes_equal_a_semi_join(spark):
    rows = spark.range(100_000).selectExpr("id + (id % 3 << 33) AS node")
    nodes = rows.where("node % 7 = 2 OR node % 32768 IN (0, 32767)")
    found = near_duplicates.rows_of_nodes(rows, nodes.union(nodes))
    assert sorted(r.node for r in found.collect()) == sorted(r.node for r in nodes.collect())


def test_thresholds_that_would_miss_pairs_are_refused(spark):
    with pytest.raises(ValueError, match="at least 0.8"):
        near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING"), 0.6)
    with pytest.raises(ValueError, match="at least 0.98"):
        similar_vectors(spark.createDataFrame([(1, [1.0], 1)], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"), 0.9)


def test_nearest_lattice_point():
    x = np.random.default_rng(2).normal(size=(200, 8)) * 2
    points = nearest_point(x)
    assert np.all((points * 2).sum(1) % 4 == 0) and np.all(((x - points) ** 2).sum(1) <= 1 + 1e-9)  # covering radius 1


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(60, 64))
    x = np.concatenate([base, base[:40] + 0.12 * draw.normal(size=(40, 64)), np.repeat(base[:1], 1100, 0) + 0.1 * draw.normal(size=(1100, 64)),
                        base[:3]]).astype(np.float32)
    label = draw.integers(0, 2, len(x))
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label, strict=True))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 64, 1), (n + 2, [float("nan")] * 64, 1), (n + 3, [None] * 64, 1), (n + 4, rows[0][1], None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == near.sum(1).tolist() + [0] * 5
    assert [r.component_id for r in found] == groups_of(n, list(zip(*np.nonzero(np.triu(near)), strict=True))) + list(range(n, n + 5))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
