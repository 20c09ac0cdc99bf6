"""Toxicity scores that see through spelling tricks.

Insults are often disguised: letters replaced by look-alike digits and signs
("m0r0n"), spread out ("i d i o t") or repeated ("looooser").  Each suspicious
word becomes a lattice of the letters it may stand for, and the most likely
path under a character trigram model of the corpus restores the word.  Spread
letters may hold several words; the known insults among them are found by a
search that weighs each against other words in its place.  A logistic regression over the restored words of labelled documents, and their
beginnings, then scores every document.

The trigram counts are summed over all documents; their table has at most
``ALPHABET ** 3`` rows.  The regression is fitted on a bounded sample of the
labelled rows (``MAX_TRAINING_DOCS``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.own_columns import with_own_columns
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

MAX_TRAINING_DOCS = 20_000
MAX_TERMS = 300
MIN_TERM_DOCS = 4
MIN_CHI_SQUARE = 30.0
PORTION = 500_000  # characters of training texts whose traits are held at once
KNOWN_LENGTH = 64  # longer words are restored each time that they occur
TERM_COST = 9.0  # negative log probability that the next of several spread words is a certain known one
STEMS = range(3, 8)  # lengths of word beginnings; inflected insults share them
THRESHOLD = 0.5

# Character classes of the trigram model: 0 is a word boundary, 1 to 26 the
# letters a to z, 27 any other letter.
ALPHABET = 28
OTHER = 27

# What a sign may stand for inside a word.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}

SIGNS = re.escape("".join(LOOK_ALIKES))
PARTS = re.compile(rf"[a-z{SIGNS}]+")
DECORATION = re.compile(r"([^\w\s])\1\1+|[!*+|]+$|^[*+|]+")
REPEATED = re.compile(r"([a-z])\1(?:\1|([a-z])\2)")
SPACED = re.compile(rf"(?<![^\W_])[a-z{SIGNS}](?:([ ._\-])[a-z{SIGNS}])(?:\1[a-z{SIGNS}])+(?![^\W_])")
RUNS = re.compile(r"(.)\1*", re.DOTALL)
DOUBLE = re.compile(r"(.)\1+")


def _class_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    table[128:] = OTHER
    return table


CLASS_OF_BYTE = _class_table()


def count_character_trigrams(docs: DataFrame) -> DataFrame:
    """(gram, n): how often each class trigram occurs in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                raw = text.as_buffer() if text.is_valid else None
                if raw is None or raw.size == 0:
                    continue
                c = np.zeros(raw.size + 2, dtype=np.int64)
                c[1:-1] = CLASS_OF_BYTE[np.frombuffer(raw, dtype=np.uint8)]
                total += np.bincount((c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:], minlength=ALPHABET ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "gram BIGINT, n BIGINT")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def trigram_costs(counts: list[tuple[int, int]]) -> np.ndarray:
    """Negative log probability of each class after the two before it, smoothed by shorter contexts."""
    n = np.zeros(ALPHABET ** 3)
    for gram, k in counts:
        n[gram] = k
    n = n.reshape(ALPHABET, ALPHABET, ALPHABET)
    one = n.sum((0, 1)) + 1.0
    one /= one.sum()
    two = n.sum(0) + 5.0 * one
    two /= two.sum(1, keepdims=True)
    three = n + 5.0 * two[None]
    return -np.log(three / three.sum(2, keepdims=True))


@dataclass
class Restorer:
    """Restores disguised words by a Viterbi search over their letter lattices."""

    costs: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def decode(self, written: str) -> str:
        """The likeliest letters behind one written word (lower case)."""
        if written in self.known:
            return self.known[written]
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}  # the letters so far as a linked list
        for run in RUNS.finditer(written):
            sign, n = run[1], len(run[0])
            letters = sign if sign.isalpha() else LOOK_ALIKES.get(sign, "")
            options = [x * k for x in letters for k in ({1, 2} if n > 1 else {1})]
            if not options:  # a separator between spread letters
                options = [""]
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in best.items():
                for option in options:
                    p, q, total = a, b, cost
                    for ch in option:
                        c = ord(ch) - 96 if "a" <= ch <= "z" else OTHER
                        total += self.costs[p, q, c]
                        p, q = q, c
                    if (p, q) not in step or total < step[p, q][0]:
                        step[p, q] = (total, (path, option))
            best = step
        path = min(((cost + self.costs[a, b, 0], path) for (a, b), (cost, path) in best.items()), key=lambda x: x[0])[1]
        parts = []
        while path:
            path, part = path
            parts.append(part)
        word = "".join(reversed(parts))
        if len(written) <= KNOWN_LENGTH:
            if len(self.known) >= 100_000:
                self.known.clear()
            self.known[written] = word
        return word

    def words(self, text: str) -> set[str]:
        """The distinct words of a text: plain ones in lower case, disguised ones restored.

        Restored words have double letters squeezed, since a disguise hides how
        many there were; see :func:`squeeze`.
        """
        lower = text.lower()
        plain = set(lower.split())
        odd = {w for w in plain if not w.isalpha()}
        plain -= odd
        found = set()
        for token in odd:
            bare = token.strip(".,;:?\"'()[]")
            if not bare.isalpha():
                bare = DECORATION.sub(" ", bare).strip()
            if bare.isalpha():
                plain.add(bare)
                continue
            for part in PARTS.findall(bare):
                if part.isalpha():
                    plain.add(part)
                elif not part.isdigit() and any(ch.isalpha() for ch in part):
                    found.add(self.decode(part))
        if REPEATED.search(lower):
            found.update(self.decode(w) for w in plain if REPEATED.search(w))
        for spread in SPACED.finditer(lower):
            letters = spread[0].replace(spread[1], "")
            if not letters.isdigit():
                found.add(self.decode(letters))
        return plain | {squeeze(w) for w in found}


@dataclass
class SpreadTerms:
    """Finds known words and beginnings (``stem-``) in spread letters, which do not show where words end.

    A Viterbi search explains all letters of a run, either one by one under the
    character model, with a word boundary wherever it is likely, or by a known term.
    """

    costs: np.ndarray
    terms: list[str]

    def __post_init__(self) -> None:
        signs = lambda ch: re.escape(ch + "".join(sign for sign, letters in LOOK_ALIKES.items() if ch in letters))
        self.patterns = [(t, re.compile(f"(?=({''.join(f'[{signs(ch)}]+' for ch in squeeze(t.rstrip('-')))}))"))
                         for t in self.terms if t.rstrip("-").isascii() and t.rstrip("-").isalpha()]

    def find(self, text: str) -> set[str]:
        """The terms among the spread letters of a text."""
        found: set[str] = set()
        for spread in SPACED.finditer(text.lower()):
            letters = spread[0].replace(spread[1], "")
            if not letters.isdigit():
                found |= self.search(letters)
        return found

    def search(self, letters: str) -> set[str]:
        """The terms on the likeliest path through a run of letters."""
        places: dict[int, list[tuple[int, str]]] = {}
        for term, pattern in self.patterns:
            for match in pattern.finditer(letters):
                places.setdefault(match.start(), []).append((match.end(1), term))
        if not places:
            return set()
        # By position, then by the last two classes: the cost and the terms so far, as a linked list.
        ahead: dict[int, dict[tuple[int, int], tuple[float, tuple | None]]] = {0: {(0, 0): (0.0, None)}}

        def reach(at: int, state: tuple[int, int], cost: float, path: tuple | None) -> None:
            states = ahead.setdefault(at, {})
            if state not in states or cost < states[state][0]:
                states[state] = (cost, path)

        for at, sign in enumerate(letters):
            for (p, q), (cost, path) in list(ahead.get(at, {}).items()):
                if q:
                    reach(at, (q, 0), cost + self.costs[p, q, 0], path)
            for (p, q), (cost, path) in ahead.pop(at, {}).items():
                for ch in sign if sign.isalpha() else LOOK_ALIKES[sign]:
                    c = ord(ch) - 96
                    reach(at + 1, (q, c), cost + self.costs[p, q, c], path)
                for end, term in places.get(at, []) if not q else []:
                    last = [ord(ch) - 96 for ch in term.rstrip("-")[-2:]]
                    reach(end, (last[0], last[1]) if term.endswith("-") else (last[-1], 0), cost + TERM_COST, (path, term))
        path = min(((cost + (self.costs[p, q, 0] if q else 0.0), path) for (p, q), (cost, path) in ahead[len(letters)].items()),
                   key=lambda x: x[0])[1]
        found = set()
        while path:
            path, term = path
            found.add(term)
        return found


def traits(word: str) -> list[str]:
    """What the regression may know a word by: the word, or a beginning such as ``stem-``."""
    return [word] + [word[:k] + "-" for k in STEMS if len(word) > k]


def squeeze(word: str) -> str:
    """The word with runs of one letter cut to a single one."""
    return DOUBLE.sub(r"\1", word)


@dataclass
class ToxicityModel:
    """The fitted regression over word traits and the character costs for restoring words.

    ``any_weight`` counts once when a text has any of the traits.
    """

    costs: np.ndarray
    bias: float
    any_weight: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        restorer = Restorer(self.costs)
        spread = SpreadTerms(self.costs, sorted(t for t in self.weights if len(t) > 2))
        squeezed = {squeeze(w): w for w in self.weights}
        known: dict[str, tuple[str, ...]] = {}

        def terms_of(word: str) -> tuple[str, ...]:
            if len(known) >= 100_000:
                known.clear()
            found = {t for t in traits(word) if t in self.weights}
            known[word] = terms = tuple(found | ({squeezed[word]} if word in squeezed else set()))
            return terms

        def score(text: str | None) -> float:
            terms: set[str] = set()
            for word in restorer.words(text or "") | spread.find(text or ""):
                terms.update(known[word] if word in known else terms_of(word))
            z = self.bias + (self.any_weight + sum(self.weights[t] for t in sorted(terms)) if terms else 0.0)
            return float(1 / (1 + np.exp(-z)))

        return score


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, np.ndarray]:
    """Ridge logistic regression by Newton steps: (bias, weights)."""
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    ridge = np.full(a.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-(a @ w)))
        step = np.linalg.solve((a * (p * (1 - p) + 1e-6)[:, None]).T @ a + np.diag(ridge), a.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), w[1:]


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: crc32 of its id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(batches: Iterator[pd.DataFrame], costs: np.ndarray) -> Iterator[pd.DataFrame]:
    """(doc_id, copy_key, toxic, traits) of labelled texts, in portions, since traits take many times the memory of their texts."""
    restorer = Restorer(costs)
    for batch in batches:
        for _, part in batch.groupby(batch["text"].str.len().cumsum() // PORTION):
            yield pd.DataFrame({"doc_id": part["doc_id"], "copy_key": [copy_key(t) for t in part["text"]], "toxic": part["toxic"],
                                "traits": [sorted({x for w in restorer.words(t) for x in traits(w)}) for t in part["text"]]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the word weights on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    Held-out documents never take part.  At most ``max_docs`` labelled
    documents are used, chosen by a hash of their id; of equally labelled ones
    that share their smallest word sequence hash, as copies do, the one with the
    smallest id counts.  The regression knows the ``MAX_TERMS`` words and
    beginnings that tell toxic texts best.
    """
    costs = trigram_costs([(r.gram, r.n) for r in count_character_trigrams(docs).collect()])
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    rows = materialize(
        docs.select("doc_id", F.col("text").cast("string")).where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
        .mapInPandas(lambda batches: training_rows(batches, costs), "doc_id BIGINT, copy_key BIGINT, toxic INT, traits ARRAY<STRING>")
        .groupBy("copy_key", "toxic").agg(F.min(F.struct("doc_id", "traits")).getField("traits").alias("traits")), "toxicity-training")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = total.n, total.toxic or 0
    if not 0 < toxic < n:
        return ToxicityModel(costs, float(np.log((toxic + 0.5) / (n - toxic + 0.5))))
    seen, hits = F.col("seen").cast("double"), F.col("hits").cast("double")
    gap = hits * n - seen * toxic
    terms = [r.trait for r in (
        rows.select("toxic", F.explode("traits").alias("trait")).groupBy("trait")
        .agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("hits"))
        .where((F.col("seen") >= MIN_TERM_DOCS) & (gap > 0))
        .withColumn("chi_square", gap * gap * n / (seen * (n - seen + 1e-9) * toxic * (n - toxic)))
        .where(F.col("chi_square") >= MIN_CHI_SQUARE)
        .orderBy(F.desc("chi_square"), "trait").limit(MAX_TERMS).collect())]
    place = {w: i for i, w in enumerate(terms)}
    wanted = F.lit(terms) if terms else F.array().cast("array<string>")
    sample = rows.select("copy_key", "toxic", F.array_intersect("traits", wanted).alias("terms")).orderBy("copy_key", "toxic").collect()
    x, y = np.zeros((len(sample), len(terms) + 1)), np.zeros(len(sample))
    for i, row in enumerate(sample):
        y[i] = row.toxic
        x[i, 0] = bool(row.terms)
        x[i, [place[t] + 1 for t in row.terms]] = 1
    bias, weights = fit_logistic(x, y)
    return ToxicityModel(costs, bias, float(weights[0]), dict(zip(terms, map(float, weights[1:]), strict=True)))


def copy_key(text: str) -> int:
    """The smallest hash of five neighbouring words; near copies mostly share it."""
    words = text.split()
    parts = [" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    return int(pd.util.hash_array(np.array(parts, dtype=object), categorize=False).min() >> np.uint64(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic).

    Null and empty texts get the score of a text without known words.  Columns
    of ``docs`` named ``score`` are replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([score(t) for t in map(lambda t: t.as_py(), texts)], pa.float64())],
                names=[*kept, "score"])

    frame = docs.select(*kept)
    return frame.mapInArrow(scored, frame.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, learnt from its labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were.

    Null and empty texts stay.  Where ``labels`` tell nothing, all documents stay.
    """
    model = fit_toxicity(docs, labels)
    if not model.weights:
        return docs
    return with_own_columns(docs, ["score"], lambda d: score_toxicity(d, model).where(F.col("score") < threshold))
