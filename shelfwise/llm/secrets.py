"""Secret scans through a trigram index.

A regular expression that needs certain words can only match texts that hold
the trigrams of those words.  Each rule's expression is turned into a Boolean
query over such trigrams, an inverted index from trigram to text answers it,
and the expression itself runs only on the texts that remain.  Rules without
mandatory trigrams run on all texts.
"""

from __future__ import annotations

from re import _constants as node
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import once
from shelfwise.sources.tables import read_table

# kind: (expression, group whose length counts, least length).  The first three are the base kinds.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\s\S]{0,20000}?-----END [A-Z ]{0,20}PRIVATE KEY-----)?", 0, 27),
}
BASE_KINDS = ("assign", "access", "hex")
MOST_SPELLINGS = 64  # a part of an expression with more spellings counts as unknown
CHUNK = 256  # lengths that are added up in one go


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams (lower case), one of which every matching text holds in full.

    An empty list means that nothing is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(spellings: set[str]) -> None:
        if spellings and min(map(len, spellings)) >= 3:
            clauses.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spellings}, key=sorted))

    def spell(items) -> set[str] | None:
        """All spellings of a sequence, or None if there are too many; parts before a gap become clauses."""
        known, whole = {""}, True
        for op, value in items:
            if op is node.LITERAL:
                part = {chr(value).lower()}
            elif op is node.SUBPATTERN:
                part = spell(value[-1])
            elif op is node.BRANCH:
                ways = [spell_alone(way) for way in value[1]]
                part = set().union(*ways) if all(w is not None for w in ways) else None
            elif op is node.IN and all(o is node.LITERAL for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif op is node.MAX_REPEAT and value[:2] == (0, 1):
                part = spell_alone(value[2])
                part = part and part | {""}
            else:
                part = None
            joined = {a + b for a in known for b in part} if part else None
            if joined is None or len(joined) > MOST_SPELLINGS:
                close(known)
                known, whole = {""}, False
            else:
                known = joined
        if whole:
            return known
        close(known)
        return None

    def spell_alone(items) -> set[str] | None:
        """Spellings of an optional or alternative part, whose own clauses are not mandatory."""
        before = len(clauses)
        found = spell(items)
        del clauses[before:]
        return found

    close(spell(parser.parse(pattern)) or set())
    return max(clauses, key=lambda c: min(map(len, c)), default=[])


def candidate_texts(texts: DataFrame, rules: dict[str, tuple[str, int, int]]) -> DataFrame:
    """(text_key, kinds): the rules whose trigram queries a text satisfies, from (text_key, text)."""
    queries = [(kind, i, gram, len(way)) for kind, (pattern, _, _) in rules.items()
               for i, way in enumerate(required_trigrams(pattern)) for gram in sorted(way)]
    grams = F.array(*[F.lit(g) for g in sorted({q[2] for q in queries})]).cast("array<string>")
    postings = texts.withColumn("_lower", F.lower("text")).select(
        "text_key", F.explode(F.filter(grams, lambda g: F.col("_lower").contains(g))).alias("gram")).distinct()
    table = texts.sparkSession.createDataFrame(queries, "kind STRING, way INT, gram STRING, needed INT")
    return (postings.join(F.broadcast(table), "gram").groupBy("text_key", "kind", "way", "needed")
            .agg(F.count(F.lit(1)).alias("held")).where("held = needed")
            .groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def _running_sums(lengths: Column) -> Column:
    """Sums of an array of numbers up to and including each of them.

    Appending copies what there is, so sums are formed within chunks first.
    """
    sums = lambda values, start: F.aggregate(
        values, F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums")),
        lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["sums"], F.array(acc["at"] + n)).alias("sums")), lambda acc: acc["sums"])
    total = lambda values: F.aggregate(values, F.lit(0), lambda acc, n: acc + n)
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(CHUNK)), lambda at: F.slice(lengths, at, CHUNK))
    return once(chunks, lambda parts: once(sums(F.transform(parts, total), F.lit(0)), lambda ends: F.flatten(
        F.transform(parts, lambda part, i: sums(part, F.when(i > 0, F.get(ends, i - 1)).otherwise(0))))))


def _spans(text: Column, kind: str, order: int, rule: tuple[str, int, int]) -> Column:
    """Sorted spans (start, order, kind, end) of one rule, in code points."""
    pattern, group, least = rule
    lengths = lambda index: F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(index)), F.length)
    found = F.struct(lengths(1).alias("all"), lengths(group + 1).alias("part"), F.transform(F.split(text, pattern, -1), F.length).alias("gap"))

    def places(f: Column) -> Column:
        # A match ends after all matches and gaps up to it.
        steps = F.zip_with(f["all"], F.slice(f["gap"], F.lit(1), F.size(f["all"])), lambda match, gap: match + gap)
        spans = F.transform(F.arrays_zip(_running_sums(steps).alias("end"), f["all"].alias("all"), f["part"].alias("part")), lambda m: F.struct(
            (m["end"] - m["all"]).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["part"].alias("part")))
        return F.transform(F.filter(spans, lambda s: s["part"] >= least), lambda s: F.struct(
            s["start"].alias("start"), s["order"].alias("order"), s["kind"].alias("kind"), s["end"].alias("end")))

    return F.when(text.rlike(pattern), once(found, places)).otherwise(F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))


def find_secrets(docs: DataFrame, rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, order, kind, end) in order of appearance.

    Ends are exclusive.  Matches of one rule do not overlap, those of several
    may.  Null texts count as empty.  A column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    keyed = docs.select(*kept).withColumn("_text_key", F.md5(F.coalesce("text", F.lit(""))))
    indexed = {k: r for k, r in rules.items() if required_trigrams(r[0])}
    candidates = candidate_texts(keyed.select(F.col("_text_key").alias("text_key"), "text"), indexed)
    joined = keyed.join(candidates.withColumnRenamed("text_key", "_text_key").withColumnRenamed("kinds", "_kinds"),
                        "_text_key", "left")
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = []
    for order, (kind, rule) in enumerate(rules.items()):
        found = _spans(F.col("text"), kind, order, rule)
        spans.append(F.when(F.array_contains("_kinds", kind), found).otherwise(nothing) if kind in indexed else found)
    return joined.withColumn("secrets", F.array_sort(F.flatten(F.array(*[F.coalesce(s, nothing) for s in spans])))).select(
        *kept, "secrets")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(span_text(of(*BASE_KINDS)), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
