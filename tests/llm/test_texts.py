"""Surrogates, secrets, fingerprints, mixing, packing and archives on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfwise.llm import fingerprints, mixing, packing, secrets, surrogates, warc

to_schema = StructType.fromDDL
DOCS = "doc_id BIGINT, text STRING, source STRING, size STRING"


def test_surrogates_keep_type_and_identity(spark):
    # All persons, addresses and numbers are made up for the test.
    text = ("Mrs. Anna Jones and Mr. John Smith; Mr Smith: +1 (603) 555-8791, 4111 1111 1111 1111 or 4111-1111-1111-1111, "
            "a.b1@mail.example.com, A.B1@MAIL.example.com, 10.20.30.40, v1.2.3")
    docs = spark.createDataFrame([(1, text, "s", "1"), (2, None, None, None), (3, "", "s", "1"), (4, "no data 12", "s", "1")], DOCS)
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = rows[1].text
    names = re.search(r"^Mrs\. (\w+) (\w+) and Mr\. (\w+) (\w+); Mr (\w+): ", new)
    assert names and names[1] in surrogates.GIVEN["latin", "female"] and names[3] in surrogates.GIVEN["latin", "male"]
    assert names[4] == names[5] and "Smith" not in new
    assert re.search(r": \+1 \(\d{3}\) \d{3}-\d{4}, 4\d{3} \d{4} \d{4} \d{4} or ", new)
    spaced, dashed = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new)
    assert spaced == dashed.replace("-", " ") and "1111 1111" not in new
    first, second = re.findall(r"\S+@\S+\.org", new)
    assert first == second and "10.20.30.40" not in new and new.endswith("v1.2.3")
    assert rows[1].replaced == 9 and (rows[2].text, rows[3].text, rows[4].text) == (None, "", "no data 12")


def test_no_part_of_a_name_or_number_is_left_over(spark):
    # All persons and numbers are made up for the test.
    private = ["Mr. John Ronald Smith", "Mrs. Smith-Jones", "Ms. McDonald", "Mr. O'Brien", "Mr. J. Smith", "Mr. J.R. Smith", "MR. SMITH", "Dr. Anna Weber",
               "Prof. Weber", "Κυρία Ελένη Παππά", "Госпожа Анна Петрова", "555 123 4567", "8 (999) 123-45-67", "06 12 34 56 78", "020 7946 0958",
               "3782 822463 10005", "2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    plain = ["12 345 678 pieces", "in 2024 2025 2026", "at 12:30:45", "std::vector", "Mr and Mrs", "The Drive Home", "order 123 456", "a 1 555 123 4567 9 code"]
    docs = spark.createDataFrame([(i, f"with {t}, then", "s", "1") for i, t in enumerate(private + plain)], DOCS)
    new = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    for old, text in zip(private, new, strict=False):
        assert text.startswith("with ") and text.endswith(", then")
        words = re.findall(r"[^\W\d_]{2,}", old)[1:] if not re.search(r"\d", old) else [old]
        assert not any(w in text for w in words), (old, text)
    assert new[len(private):] == [f"with {t}, then" for t in plain]
    by_name = dict(zip(private, new, strict=False))
    surname = lambda old: by_name[old].removesuffix(", then").split()[-1].lower()
    assert surname("Mr. John Ronald Smith") == surname("Mr. J. Smith") == surname("MR. SMITH") and by_name["MR. SMITH"][5:-6].isupper()
    assert re.fullmatch(r"with Mr\. \p{Lu}\. \p{L}+, then".replace(r"\p{Lu}", "[A-Z]").replace(r"\p{L}", "[A-Za-z]"), by_name["Mr. J. Smith"])
    assert re.fullmatch(r"with Κυρία [\u0370-\u03ff]+ [\u0370-\u03ff]+, then", by_name["Κυρία Ελένη Παππά"])
    assert re.fullmatch(r"with 8 \(\d{3}\) \d{3}-\d\d-\d\d, then", by_name["8 (999) 123-45-67"])


def test_surrogates_stay_distinct(spark):
    # 400 made-up persons share one surname; twelve given names cannot tell them apart without new draws.
    people = [f"Mr. X{chr(97 + i // 26)}{chr(97 + i % 26)} Smith" for i in range(400)]
    docs = spark.createDataFrame([(i, f"{p} and {p}", "s", "1") for i, p in enumerate(people)], DOCS)
    texts = [r.text for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len(set(texts)) == 400 and all(a == b for a, b in (t.split(" and ") for t in texts))


def test_required_trigrams():
    assert secrets.required_trigrams("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secrets.required_trigrams("(?:abc|de)x?") == [] == secrets.required_trigrams("[0-9a-f]{24,}")
    assert secrets.required_trigrams("(?:abcd)?[0-9]+xyz") == [frozenset({"xyz"})]


def test_secret_spans_equal_plain_search(spark):
    # Credentials are made up for the test.
    texts = ["token = abcdefgh é password: 'short' passwd=12345", "AKIA" + "Q" * 16 + " AKIAQ x" + "0a" * 12, "ß" * 5 + "API_KEY=\"zzzzzz\"" * 3,
             "", None, "secret=token=abcdefg", "x" * 60_000 + " ghp_" + "a1" * 18]
    docs = spark.createDataFrame([(i, t, "s", "1") for i, t in enumerate(texts)] * 2, DOCS)
    for row in secrets.find_secrets(docs).collect():
        expected = sorted((m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(secrets.RULES.items())
                          for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row.secrets] == expected


def test_many_secrets_in_one_text_and_whole_private_keys(spark):
    # Keys are made up for the test.
    many = " ".join(f"{i:024x}" for i in range(40_000))
    body = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\n" + "QUJD\n" * 30 + "-----END RSA PRIVATE KEY-----"
    docs = spark.createDataFrame([(1, many, "s", "1"), (2, f"é {body} end", "s", "1"), (3, "-----BEGIN PRIVATE KEY----- cut", "s", "1")], DOCS)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found[1] == [(i * 25, 2, "hex", i * 25 + 24) for i in range(40_000)]
    assert found[2] == [(2, 7, "private_key", 2 + len(body))] and found[3] == [(0, 7, "private_key", 27)]


def test_fingerprints_follow_order(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[200:] + words[:200]), " ".join(reversed(words)), "", None, "one", "two"]
    rows = fingerprints.with_fingerprint(spark.createDataFrame([(i, t, "s", "1") for i, t in enumerate(texts)], DOCS))
    base = rows.where("doc_id = 0").select(F.col("fingerprint").alias("base"))
    like = [r.like for r in rows.join(F.broadcast(base), F.lit(True)).orderBy("doc_id").select(
        fingerprints.likeness(F.col("base"), F.col("fingerprint")).alias("like")).collect()]
    assert like[1] == 1 and 0.3 < like[2] < 0.8 and like[3] < 0.1 and like[4:] == [0, 0, 0, 0]


def test_an_insertion_changes_few_tokens_of_unspaced_text(spark):
    draw = random.Random(5)
    chinese = "".join(chr(draw.randrange(0x4e00, 0x9000)) for _ in range(4000))
    encoded = base64.b64encode(draw.randbytes(30_000)).decode()
    for text in (chinese, encoded):
        pair = spark.createDataFrame([(text, "x" + text)], "a STRING, b STRING")
        found = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pair, "a", "fa"), "b", "fb")
        assert found.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).first()[0] > 0.9


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source STRING, source_size BIGINT")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target == pytest.approx({"a": 780, "b": 30, "c": 300, None: 0})


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "word " * (i % 90), f"s{i % 3}" if i % 7 else None, "own") for i in range(6000)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs)
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    assert mixed.count() == len(rows) and mixed.where("copies > 3").count() == 0
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_tokenizing_holds_the_ids_of_few_texts_at_once():
    n = 2 * packing.PORTION + 1
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": [f"text {i}" for i in range(n)]})
    parts = list(packing.cut_texts(iter([batch, batch[:0]]), packing.default_tokenizer(), packing.CAPACITY, keep_ids=True))
    assert max(len(set(p["doc_id"].to_pylist())) for p in parts) <= packing.PORTION
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = {i: part for p in parts for i, part in zip(p["doc_id"].to_pylist(), p["ids"].to_pylist(), strict=True)}
    assert {i: tokenizer.decode(part[:-1]) for i, part in ids.items()} == {i: f"text {i}" for i in range(n)}


def test_packing_is_an_exact_round_trip(spark):
    texts = ["", None, "a b c", "é <|endoftext|> ß", "lorem ipsum " * 3000] + [f"text {i} " * (i % 200) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "s", "1") for i, t in enumerate(texts)], DOCS)
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=256, keep_ids=True).toPandas().sort_values(["doc_id", "start"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = [i for part in rows.ids for i in part]
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]] and set(rows.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in r.ids)) == r.ids_crc32 for r in rows.itertuples())
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and sorted(filled.index) == list(range(len(filled))) and filled.sum() > 0.97 * 256 * len(filled)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, "http://a/3", None), (4, None, "é\r\n\r\nWARC/1.1\r\n" * 50), (None, "http://a/5", "")]
    warc.write_warc(spark.createDataFrame(pages, "id BIGINT, target_uri STRING, payload STRING"), scratch)
    archive = warc.read_warc(spark, scratch, verify=True)
    rows = {r.record_id: r for r in archive.collect()}
    only = archive.where("record_type = 'revisit'").collect()
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_bytes == 4
    assert rows["<urn:page:>"].refers_to == "<urn:page:3>" and rows["<urn:page:3>"].payload == b""
    long = rows["<urn:page:4>"]
    assert long.payload.decode() == pages[3][2]
    assert long.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(long.payload).digest()).decode()
    assert {r.record_id for r in only} == {"<urn:page:1>", "<urn:page:>"}


def test_shuffled_pages_lose_no_payload(spark, scratch):
    pages = spark.range(2000).selectExpr("id", "concat('http://a/', id) AS target_uri", "concat('payload ', id % 1000) AS payload")
    warc.write_warc(pages.union(pages.where("id = 1999")).repartition(7), scratch)
    kinds = warc.read_warc(spark, scratch).groupBy("payload_digest").pivot("record_type", ["response", "revisit"]).count()
    assert kinds.groupBy("response", "revisit").count().orderBy("revisit").collect() == [(1, 1, 999), (1, 2, 1)]


def test_filters_reach_the_reader_and_payloads_are_skipped(tmp_path):
    record = lambda kind, body: f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    raw = (record("metadata", "m" * 5000) + record("resource", "kept")).encode()

    class Counting(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    reader = warc.WarcReader(to_schema("record_type STRING, payload BINARY"), str(tmp_path), False)
    wanted = EqualTo(("record_type",), "resource")
    assert list(reader.pushFilters([wanted, EqualTo(("payload_bytes",), 4)])) == [EqualTo(("payload_bytes",), 4)]
    stream = Counting(raw)
    assert [r["payload"] for r in reader.records(stream)] == [b"kept"] and stream.taken == 4
