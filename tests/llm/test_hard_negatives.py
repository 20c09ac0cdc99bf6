"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as module
from shelfwise.llm.hard_negatives import SplitTree, hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, node STRING"


def all_pairs(rows: list[tuple], anchor) -> list[tuple]:
    x = np.stack([np.floor(np.asarray(r[1], dtype=np.float32).astype(np.float64) * 256) for r in rows]).astype(np.int64)
    found = []
    for i, row in enumerate(rows):
        if not anchor(row[0]):
            continue
        scores = (x @ x[i]).tolist()
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == row[2]][:5]:
            hard = [j for j in order if rows[j][2] != row[2] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(row[0], rows[p][0], k, rows[j][0], scores[p], scores[j]) for k, j in enumerate(hard[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.02, 0.3])
def test_hard_negatives_equal_a_search_through_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "ROWS", 100)
    monkeypatch.setattr(module, "ANCHORS", 16)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(12, 24))[draw.integers(0, 12, 900)] / 4 + spread * draw.normal(size=(900, 24))
    x[300:420] = x[5]  # many copies, so ids decide
    rows = [(i, v.tolist(), int(c), "x") for i, (v, c) in enumerate(zip(x, draw.integers(0, 6, 900), strict=True))]
    odd = [(1000, None, 1, "x"), (1010, rows[0][1], None, None), (1020, [float("nan")] * 24, 1, "x"), (1030, [None] * 24, 1, "x"),
           (1040, [float("inf")] * 24, 1, "x")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0)


def test_few_short_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "a"), (1, [1.0], 1, "a"), (2, [0.9], 2, "a"), (2, [0.9], 2, "a"), (3, [], 2, "a"), (4, [-1.0], 3, "a")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, k, 2, 65536, 230 * 256) for k in (1, 2)]
    for none in ([], [(1, None, 1, "a")], rows[:1]):
        assert hard_negatives(spark.createDataFrame(none, SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too long for exact scores"):
        hard_negatives(spark.createDataFrame([(1, [1e9], 1, "a")], SCHEMA), F.lit(True))


def test_ranges_skip_leaves_without_losing_rows(spark):
    draw = np.random.default_rng(2)
    x = np.round(draw.normal(size=(8, 16))[draw.integers(0, 8, 2000)] * 200 + draw.normal(size=(2000, 16)) * 8)
    tree = SplitTree(x[:500])
    leaf, reach = tree.place(x)
    norm = (x ** 2).sum(1)
    ranges = [(int(c), k, *(float(v) for v in (reach[leaf == c, k].min(), reach[leaf == c, k].max(), norm[leaf == c].min(), norm[leaf == c].max())))
              for c in np.unique(leaf) for k in range(reach.shape[1])]
    tree.learn_ranges(spark.createDataFrame(ranges, "leaf BIGINT, pos INT, low DOUBLE, high DOUBLE, least DOUBLE, most DOUBLE"))
    scores = x[:50] @ x.T
    low, high = np.sort(scores, axis=1)[:, -5], scores.max(1)
    visited = tree.leaves_to_visit(x[:50], low, high)
    i, j = np.nonzero(scores >= low[:, None])
    assert visited[i, leaf[j]].all() and visited.sum() < 0.5 * 50 * len(np.unique(leaf))
