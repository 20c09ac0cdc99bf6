"""WARC archives: a Spark data source that reads them and a writer that stores equal payloads once.

Reading plans one partition per group of files.  Filters on the record type
and on header columns reach the reader, which parses a record's headers first
and steps over the payload of records that are not wanted.  A schema without
``payload`` steps over all payloads.

    read_warc(spark, "hdfs:///archives").where("record_type = 'response'")
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sinks.writers import materialize

# Column: the header it holds.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{c} STRING" for c in HEADERS) + ", payload_bytes BIGINT, payload BINARY"
BATCH_RECORDS, BATCH_BYTES = 1000, 16 << 20
PARTITION_BYTES = 128 << 20

BASE16 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA, verify: bool = False) -> DataFrame:
    """The records of the archives under ``path``, with the columns of ``schema``.

    Turns on filter pushdown to Python sources for the session, which reading
    needs; ``verify`` compares each payload with its digest.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("verify", str(verify).lower()).schema(schema).load(path)


@dataclass
class Files(InputPartition):
    """The archives that one task reads."""

    paths: list[str]


class WarcSource(DataSource):
    """Reads the ``.warc``, ``.gz`` and text files of a folder, or one file, as WARC records.

    ``payload_bytes`` is the length of the full payload: that of the record, or
    for revisits the one their HTTP header states.  Option ``verify`` compares
    each payload read with its digest.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"], self.options.get("verify", "false").lower() == "true")


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str, verify: bool):
        self.schema, self.path, self.verify = schema, path, verify
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                value = f.value if not isinstance(f, IsNotNull) else ()
                self.wanted.append((HEADERS[column].lower(), type(f).__name__, tuple(value) if isinstance(f, In) else (value,)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = pafs.FileSystem.from_uri(self.path)
        info = store.get_file_info(path)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.is_file else store.get_file_info(pafs.FileSelector(path, recursive=True))
        groups, size = [Files([])], 0
        for f in sorted((f for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))), key=lambda f: f.path):
            if groups[-1].paths and size + f.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        store, _ = pafs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for row in self.records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def records(self, stream: io.BufferedReader) -> Iterator[dict]:
        """The wanted records of one archive."""
        payloads = "payload" in self.schema.names or self.verify
        while first := stream.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {first[:60]!r}")
            headers, _ = read_headers(stream)
            left = int(headers["content-length"])
            if not self.accepts(headers):
                skip(stream, left)
                continue
            http, length = {}, left
            if headers.get("content-type", "").startswith("application/http"):
                status = stream.readline()
                http, used = read_headers(stream)
                used += len(status)
                length = left = int(headers["content-length"]) - used
            body = stream.read(left) if payloads else skip(stream, left)
            if headers.get("warc-type") == "revisit":
                length, body = int(http.get("content-length", 0)), None
            elif self.verify and "warc-payload-digest" in headers and sha1_of(body) != headers["warc-payload-digest"]:
                raise ValueError(f"damaged payload in {headers.get('warc-record-id')}")
            yield {c: headers.get(h.lower()) for c, h in HEADERS.items()} | {"payload_bytes": length, "payload": body}

    def accepts(self, headers: dict[str, str]) -> bool:
        for name, test, values in self.wanted:
            value = headers.get(name)
            if value is None or test == "StringStartsWith" and not value.startswith(values[0]) or (
                    test in ("EqualTo", "In") and value not in values):
                return False
        return True


def read_headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to an empty one, by lower-case name, and their bytes with that line."""
    used, headers = 0, {}
    while (line := stream.readline()).strip():
        used += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, used + len(line)


def skip(stream: io.BufferedReader, size: int) -> None:
    """Step over bytes without keeping them."""
    if stream.seekable():
        stream.seek(size, io.SEEK_CUR)
    else:
        while size > 0:
            size -= len(stream.read(min(size, 1 << 20))) or size


def sha1_of(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def sha1_base32(column: str) -> Column:
    """The SHA-1 of a text or binary column in upper-case base32."""
    digest = F.sha1(F.col(column).cast("binary"))
    part = lambda i: F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*[part(i) for i in range(4)]), BASE16, BASE32)


def write_warc(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (``id``, ``target_uri``, ``payload`` text) under ``path``.

    Of rows with equal payloads the one with the largest ``id`` becomes a
    response, the others revisit it.  Null payloads count as empty.  Records
    are named ``<urn:page:id>``.
    """
    # Numbered once: shuffled input comes in another order when it is read again.
    rows = materialize(pages.select("id", "target_uri", F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"digest": sha1_base32("payload"), "place": F.monotonically_increasing_id()}), "pages", compression="zstd")
    last = rows.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("last"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("place") != F.col("last.place")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("target_uri", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("last.id")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    (rows.join(last, "digest").withColumn("block", block)
     .select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", compression).text(path))
