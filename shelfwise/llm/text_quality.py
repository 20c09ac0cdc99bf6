"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics: its length, the shares of letters
in upper case, digits, signs and white space, how often words and lines
repeat and how well it compresses.  Good and bad documents are modelled as two
normal distributions of these statistics.  Their covariances are shrunk
towards their diagonal, and the score follows from the difference of the log
densities, whose Mahalanobis distances use the covariances' Cholesky factors.

Means and covariances are sums over all labelled documents outside the
held-out fold, computed by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.toxicity import held_out
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

THRESHOLD = 0.3
SHRINKAGE = 0.1  # share of the diagonal in a class covariance
FLOOR = 1e-3  # least variance of a standardised statistic
STATISTICS = ["length", "upper", "digits", "signs", "stops", "space", "other", "distinct_words", "word_length",
              "distinct_lines", "compressed", "longest_word"]
SIGNS = np.frombuffer(b"!#$%&*|<>{}[]=_~^@+\\/", dtype=np.uint8)
STOPS = np.frombuffer(b".,;:?", dtype=np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; those of a null text equal an empty one's."""
    raw = (text or "").encode()
    n = max(len(raw), 1)
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    upper, lower = seen[65:91].sum(), seen[97:123].sum()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    root = lambda part, whole: float(np.sqrt(part / max(whole, 1)))
    return [
        float(np.log1p(len(raw))), root(upper, upper + lower), root(seen[48:58].sum(), n), root(seen[SIGNS].sum(), n),
        root(seen[STOPS].sum(), n), root(seen[[9, 10, 11, 12, 13, 32]].sum(), n), root(seen[128:].sum(), n),
        root(len(set(words)), len(words)), float(np.log1p(len(raw) / max(len(words), 1))),
        root(len(set(lines)), len(lines)), root(len(zlib.compress(raw, 1)), n + 20),
        float(np.log1p(max(map(len, words), default=0)))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text_statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))],
                names=["doc_id", "statistics"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(describe, "doc_id BIGINT, statistics ARRAY<DOUBLE>")


@dataclass
class NormalClass:
    """One class: its weight, mean and the inverse Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.log_share + np.log(np.diag(self.whiten)).sum() - 0.5 * (z * z).sum(1)


@dataclass
class QualityModel:
    """Two normal classes over statistics that are standardised by ``center`` and ``scale``."""

    center: np.ndarray
    scale: np.ndarray
    bad: NormalClass | None
    good: NormalClass | None
    share: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities of good quality."""
        if self.bad is None or self.good is None:
            return np.full(len(statistics), self.share)
        x = (statistics - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.good.log_density(x) - self.bad.log_density(x), -50, 50)))


def fit_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes on the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  With fewer than two
    documents in a class every score is the share of good ones (none: 0.5).
    """
    d = len(STATISTICS)
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    x = [F.col("statistics")[i] for i in range(d)]
    sums = {r["quality"]: r for r in statistics.join(known, "doc_id").groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(d) if i <= j]).alias("second")).collect()}
    n = {c: sums[c]["n"] if c in sums else 0 for c in (0, 1)}
    total = n[0] + n[1]
    share = n[1] / total if total else 0.5
    if min(n.values()) < 2:
        return QualityModel(np.zeros(d), np.ones(d), None, None, share)
    first, second = {}, {}
    for c in (0, 1):
        first[c], upper = np.array(sums[c]["first"]), np.zeros((d, d))
        upper[np.triu_indices(d)] = sums[c]["second"]
        second[c] = upper + np.triu(upper, 1).T
    center = (first[0] + first[1]) / total
    scale = np.sqrt(np.maximum(np.diag(second[0] + second[1]) / total - center ** 2, 1e-6))

    def normal(c: int) -> NormalClass:
        mean = first[c] / n[c]
        covariance = (second[c] / n[c] - np.outer(mean, mean)) / np.outer(scale, scale)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + FLOOR * np.eye(d)
        return NormalClass(float(np.log(n[c] / total)), (mean - center) / scale, np.linalg.inv(np.linalg.cholesky(covariance)))

    return QualityModel(center, scale, normal(0), normal(1), share)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) with the probability that a document is good."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(np.stack(batch["statistics"]))})

    return statistics.mapInPandas(scored, "doc_id BIGINT, score DOUBLE")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, learnt from its labelled ones."""
    statistics = materialize(with_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    model = fit_quality(statistics, read_table(spark, tables_dir, "labels"))
    return score_quality(statistics, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
