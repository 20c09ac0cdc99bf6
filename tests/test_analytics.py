"""Approximate, sampled and learned queries checked against exact or brute-force results."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.operators.components import connected_components, groups_by_value
from shelfwise.operators.similarity import candidate_names, similar_name_pairs, trigram_set


def _jaccard(a: str, b: str) -> float:
    ga = {a[i:i + 3] for i in range(len(a) - 2)}
    gb = {b[i:i + 3] for i in range(len(b) - 2)}
    return len(ga & gb) / len(ga | gb)


def test_components_match_union_find(spark):
    # Invented edges: three components, one linked through a shared value only.
    edges = [("i1", "b1"), ("i2", "b1"), ("i2", "b2"), ("i3", "b2"), ("i4", "b3"),
             ("i5", "b4"), ("i6", "b4"), ("i6", "b5"), ("i7", "b5"), ("i8", "b5")]
    df = spark.createDataFrame(edges, "id string, value string")
    got = {r.id: (r.group_id, r.group_size) for r in groups_by_value(df).collect()}
    assert got == {"i1": ("i1", 3), "i2": ("i1", 3), "i3": ("i1", 3), "i4": ("i4", 1),
                   "i5": ("i5", 4), "i6": ("i5", 4), "i7": ("i5", 4), "i8": ("i5", 4)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a BIGINT, b BIGINT")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0
    chain = spark.createDataFrame([(f"i{i:03}", f"v{j}") for i in range(150) for j in (i, i + 1)], "id STRING, value STRING")
    assert groups_by_value(chain).select("group_id", "group_size").distinct().collect() == [("i000", 150)]


if not os.environ.get("TEST_DATA_DIR"):
    raise RuntimeError("TEST_DATA_DIR must name the test data folder")


def test_names_with_common_words_bring_few_candidates(spark):
    # Made-up names: many share their words, few are nearly the same.
    draw = random.Random(4)
    names = {f"контейнер {draw.choice(['большой', 'складной'])} универсальный {draw.randrange(10**4):04} {draw.randrange(10**8):08} мм" for _ in range(300)}
    names = sorted(names | {n.replace(" мм", " м") for n in list(names)[:40]} | {"а", "абв", "абвг", "абвгд", "аааа", "ааааа"})
    grams = [{n[i:i + 3] for i in range(len(n) - 2)} for n in names]
    alike = {(str(i).zfill(3), str(j).zfill(3)) for j in range(len(names)) for i in range(j)
             if grams[i] and grams[j] and 10 * len(grams[i] & grams[j]) >= 9 * len(grams[i] | grams[j])}
    items = spark.createDataFrame([(str(i).zfill(3), n) for i, n in enumerate(names)], "id STRING, norm_name STRING")
    assert len(alike) >= 40
    assert {(r.id_a, r.id_b) for r in similar_name_pairs(items).collect()} == alike
    sets = items.select(F.col("id").alias("node"), trigram_set(F.col("norm_name")).alias("grams")).withColumn("n", F.size("grams")).where("n > 0")
    assert candidate_names(sets, 9).count() <= 3 * len(alike)
