"""Toxicity and quality: restoring disguised words, held-out accuracy and odd inputs."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import text_quality, toxicity
from shelfwise.sources.tables import read_table

ODD = "doc_id BIGINT, text STRING, score STRING"


@pytest.fixture(scope="module")
def model(spark, large):
    return toxicity.fit_toxicity(read_table(spark, large, "documents"), read_table(spark, large, "labels"))


@pytest.fixture(scope="module")
def large():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_disguised_insults_are_restored(model):
    words = toxicity.Restorer(model.costs).words
    # Made-up insults in the disguises that the module describes.
    for text, word in [("a m0r0n", "moron"), ("1d10t!", "idiot"), ("s t u p i d", "stupid"), ("i.d.i.o.t", "idiot"),
                       ("looooser", "loser"), ("iiddiioott", "idiot"), ("m" + "0" * 40 + "ron", "moron"), ("l" + "o" * 300 + "ser", "loser")]:
        assert word in words(text), text


def test_decoding_finds_the_likeliest_of_all_readings(model):
    restorer = toxicity.Restorer(model.costs)
    for written in ("m0r0n", "1d10t", "6l4*s", "llo0s3r", "a*b*c*", "6" * 3 + "1"):
        runs = [(m[1], len(m[0])) for m in toxicity.RUNS.finditer(written)]
        ways = [[x * k for x in (sign if sign.isalpha() else toxicity.LOOK_ALIKES[sign]) for k in ({1, 2} if n > 1 else {1})] for sign, n in runs]

        def cost(word: str) -> float:
            c = [0, 0, *[ord(ch) - 96 for ch in word], 0]
            return sum(model.costs[c[i - 2], c[i - 1], c[i]] for i in range(2, len(c)))

        assert cost(restorer.decode(written)) == pytest.approx(min(cost("".join(way)) for way in itertools.product(*ways)))


def test_training_holds_the_traits_of_few_texts_at_once():
    names = [f"text{a}{b}" for a in "abcde" for b in "fghijkl"]
    batch = pd.DataFrame({"doc_id": range(35), "text": [f"{x} ".ljust(toxicity.PORTION // 10) for x in names], "toxic": 0})
    costs = np.ones((toxicity.ALPHABET,) * 3)
    parts = list(toxicity.training_rows(iter([batch, batch[:0]]), costs))
    assert max(map(len, parts)) <= 10
    rows = pd.concat(parts)
    assert list(rows.doc_id) == list(range(35)) and all(x in t for x, t in zip(names, rows.traits, strict=True))


def test_nothing_is_dropped_where_labels_tell_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "own") for i in range(9)], ODD)
    for labels in ([], [(i, 1) for i in range(9)]):
        kept = toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"))
        assert sorted(kept.collect()) == sorted(docs.collect())


def test_insults_among_other_spread_words_count_as_written_plainly(model):
    score = model.scorer()
    # Made-up insults.
    for plain, spread in [("you are a moron", "you are a m o r o n"), ("a stupid man", "a s t u p i d man"),
                          ("what a loser you are", "w h a t a l o s e r y o u a r e"),
                          ("the train is late again " * 9 + "you stupid idiot", " ".join("thetrainislateagain" * 9 + "youstupididiot"))]:
        assert score(spread) == pytest.approx(score(plain)) and score(spread) > 5 * score(""), spread
    assert score("c l a s s") == score("class")


def test_toxicity_of_held_out_documents(spark, large, model):
    docs = read_table(spark, large, "documents").where(toxicity.held_out())
    rows = toxicity.score_toxicity(docs, model).join(read_table(spark, large, "labels"), "doc_id").select("score", "toxic").toPandas()
    predicted = rows.score >= toxicity.THRESHOLD
    assert (predicted == (rows.toxic == 1)).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_toxicity_keeps_columns_and_takes_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (1, "word " * 50_000, "z"), (1, None, "x")], ODD)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_fitting_without_labels_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], ODD)
    fitted = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id BIGINT, toxic INT"))
    assert fitted.weights == {}


def test_quality_of_held_out_documents(spark, large):
    rows = text_quality.quality_scores(spark, large).join(read_table(spark, large, "labels"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_log_density_is_the_normal_one():
    mean, spread = np.array([1.0, -1.0]), np.array([[2.0, 0.5], [0.5, 1.0]])
    one = text_quality.NormalClass(0.0, mean, np.linalg.inv(np.linalg.cholesky(spread)))
    x = np.array([[0.3, 0.2]])
    expected = -0.5 * np.log(np.linalg.det(spread)) - 0.5 * (x - mean) @ np.linalg.inv(spread) @ (x - mean).T
    assert one.log_density(x)[0] == pytest.approx(expected[0, 0])


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 100_000), (1, None)], "doc_id BIGINT, text STRING")
    statistics = text_quality.with_statistics(docs)
    fitted = text_quality.fit_quality(statistics, spark.createDataFrame([(1, 1)], "doc_id BIGINT, quality INT"))
    assert text_quality.score_quality(statistics, fitted).where(F.col("score").between(0, 1)).count() == 4
