"""Paged collections of the inventory service as a Spark data source.

The service lists a collection with ``limit``/``offset`` pages of up to 1,000
rows, each wrapped in an envelope whose ``meta.size`` gives the collection
size.  The reader asks for the first page on the driver to learn the size,
plans page ranges as input partitions, and reads them on executors.  The last
partition reads on past the planned end until an empty page, in case the
collection grew during the scan.  Any page may be shorter than asked for; the
next one begins where its rows end.

Each page is retried on network errors and server errors with exponential
backoff; a 429 waits for ``Retry-After``.  A 401, an exhausted page or one of
another offset fails the job, so a partial scan is never published.  Rows are
emitted as JSON text with their page offset, index and scan position;
:func:`scan_collection` parses them on the JVM side with a schema.

The two properties that the service can filter by, stock and folder, are
columns of their own.  ``where("stock > 0")`` or a comparison of
``folder_href`` with a text on a scanned assortment reaches the request, and
the service sends only such items.

Requests use Basic authentication from the environment variables named by the
``user_env`` and ``password_env`` options.  An address other than ``http(s)://``
is a folder of saved pages, one envelope per line, on any file system that
Spark reads; the scans below take either.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, InputPartition
from pyspark.sql.types import StructType

from shelfwise.functions.items import folder_path
from shelfwise.functions.links import clean_link_id
from shelfwise.sources.envelopes import ASSORTMENT_ROW_SCHEMA, FOLDER_ROW_SCHEMA, STOCK_ROW_SCHEMA

SOURCE_NAME = "inventory_pages"
RAW_SCHEMA = "page_offset BIGINT, page_index INT, pos BIGINT, stock DOUBLE, folder_href STRING, row STRING"


class PageFailed(RuntimeError):
    """A page could not be read; the scan must not be published."""


class HttpTransport:
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.timeout = float(options.get("timeout", "120"))
        self.extra = options.get("query", "")
        user = os.environ.get(options.get("user_env", "INVENTORY_USER"), "")
        password = os.environ.get(options.get("password_env", "INVENTORY_PASSWORD"), "")
        token = base64.b64encode(f"{user}:{password}".encode()).decode()
        self.headers = {"Authorization": f"Basic {token}", "Accept": "application/json"}

    def get(self, offset: int, limit: int, attempt: int) -> tuple[int, dict | None, float | None]:
        query = f"limit={limit}&offset={offset}" + (f"&{self.extra}" if self.extra else "")
        sep = "&" if "?" in self.url else "?"
        req = urllib.request.Request(f"{self.url}{sep}{query}", headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, json.loads(resp.read().decode("utf-8")), None
        except urllib.error.HTTPError as err:
            retry_after = err.headers.get("Retry-After") if err.headers else None
            return err.code, None, float(retry_after) if retry_after else None


def fetch_page(transport, offset: int, limit: int, retries: int, backoff: float) -> dict:
    """One page, retried; raises :class:`PageFailed` when it cannot be read."""
    last = None
    for attempt in range(retries + 1):
        try:
            code, body, retry_after = transport.get(offset, limit, attempt)
        except (OSError, ValueError) as err:
            code, body, retry_after, last = None, None, None, err
        if code == 200 and body is not None:
            return body
        if code == 401:
            raise PageFailed(f"authentication refused at offset {offset}")
        if code is not None and 400 <= code < 500 and code != 429:
            raise PageFailed(f"status {code} at offset {offset}")
        last = last or f"status {code}"
        if attempt < retries:
            time.sleep(retry_after if code == 429 and retry_after is not None else backoff * (2 ** attempt))
    raise PageFailed(f"page at offset {offset} failed after {retries + 1} tries: {last}")


class PageRange(InputPartition):
    """Offsets ``start`` to ``end`` in pages of ``step`` rows of a collection of ``size`` rows."""

    def __init__(self, start: int, end: int, last: bool, step: int, size: int):
        super().__init__((start, end, last, step, size))
        self.start, self.end, self.last, self.step, self.size = start, end, last, step, size


class PagedReader(DataSourceReader):
    transport = HttpTransport

    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", "1000"))
        self.retries = int(self.options.get("retries", "5"))
        self.backoff = float(self.options.get("backoff", "1.0"))
        self.max_partitions = int(self.options.get("partitions", "5"))

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the request to items in stock or of one folder; Spark checks the rows again."""
        in_stock = any(isinstance(f, GreaterThan) and f.attribute == ("stock",) and f.value >= 0 for f in filters)
        folder = next((f.value for f in filters if isinstance(f, EqualTo) and f.attribute == ("folder_href",)), None)
        self.options["query"] = narrowed_query(self.options.get("query", ""), in_stock, folder)
        yield from filters

    def partitions(self):
        first = fetch_page(self.transport(self.options), 0, self.page_size, self.retries, self.backoff)
        got = len(first.get("rows") or [])
        size = int((first.get("meta") or {}).get("size") or got)
        # A service may return shorter pages than it is asked for.
        step = got if 0 < got < min(self.page_size, size) else self.page_size
        pages = max(1, -(-size // step))
        parts = max(1, min(self.max_partitions, pages))
        per = -(-pages // parts)
        out = []
        for p in range(parts):
            lo, hi = p * per, min(pages, (p + 1) * per)
            if lo >= hi:
                break
            out.append(PageRange(lo * step, hi * step, hi == pages, step, size))
        return out

    def read(self, partition: PageRange):
        transport = self.transport(self.options)
        offset = partition.start
        while offset < partition.end or partition.last:
            page = fetch_page(transport, offset, partition.step, self.retries, self.backoff)
            rows = page.get("rows") or []
            if (page.get("meta") or {}).get("offset", offset) != offset:
                raise PageFailed(f"asked for offset {offset}, got that of {page['meta']['offset']}")
            if not rows and offset < partition.size:
                raise PageFailed(f"no rows at offset {offset} of {partition.size}")
            if not rows:
                break
            if not partition.last:  # the rest belongs to the next range
                rows = rows[:partition.end - offset]
            for i, row in enumerate(rows):
                fields = row if isinstance(row, dict) else {}
                stock, folder = fields.get("stock"), fields.get("productFolder") or {}
                yield (offset, i, offset + i, None if stock is None else float(stock), (folder.get("meta") or {}).get("href"),
                       json.dumps(row, ensure_ascii=False))
            offset += len(rows)


class PagedCollectionSource(DataSource):
    """``spark.read.format("inventory_pages").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return RAW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedCollectionSource)


def saved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of saved pages; fails when they leave out any position of the collection they name.

    A page saved more than once counts once, its longest copy.
    """
    pages = spark.read.schema("meta STRUCT<size: BIGINT, offset: BIGINT>, rows ARRAY<STRING>").json(folder)
    check_positions(pages.select("meta.size", "meta.offset", F.coalesce(F.size("rows"), F.lit(0)).alias("n")), folder)
    copies = Window.partitionBy("page_offset").orderBy(F.desc(F.size("rows")), F.desc("rows"))
    return (pages.select(F.col("meta.offset").alias("page_offset"), "rows").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
            .select("page_offset", F.posexplode("rows").alias("page_index", "row"))
            .select("page_offset", "page_index", (F.col("page_offset") + F.col("page_index")).alias("pos"), "row"))


def check_positions(pages: DataFrame, folder: str) -> None:
    """Fail unless pages (``size``, ``offset``, ``n`` rows) follow each other from 0 to the collection's size.

    They do when each ends where another begins, the last at the size, and all
    together hold as many rows.
    """
    size = pages.agg(F.max("size").alias("size")).first().size or 0
    distinct = pages.groupBy("offset").agg(F.max("n").alias("n")).where("n > 0")
    starts = distinct.select(F.col("offset").alias("end"))
    ends = distinct.select((F.col("offset") + F.col("n")).alias("end")).unionByName(
        distinct.sparkSession.createDataFrame([(0,)], "end BIGINT"))
    gap = ends.where(F.col("end") < size).join(starts, "end", "left_anti").agg(F.min("end").alias("at")).first().at
    held = distinct.agg(F.sum("n").alias("n")).first().n or 0
    if gap is not None:
        raise PageFailed(f"saved pages lack the rows from position {gap} of {size}: {folder}")
    if held != size:
        raise PageFailed(f"saved pages overlap or exceed the collection: {held} rows for {size}: {folder}")


def raw_rows(spark: SparkSession, url: str, page_size: int, options: dict[str, str]) -> DataFrame:
    """Rows of a collection as JSON text with their page offset, index and scan position."""
    if not url.startswith(("http://", "https://")):
        return saved_rows(spark, url)
    register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return (spark.read.format(SOURCE_NAME).option("url", url).option("page_size", str(page_size))
            .options(**{k: str(v) for k, v in options.items()}).load())


def scan_collection(spark: SparkSession, url: str, row_schema: str = ASSORTMENT_ROW_SCHEMA,
                    page_size: int = 1000, **options: str) -> DataFrame:
    """Read a paged collection: ``pos``, page offset and index, and the typed row fields."""
    return raw_rows(spark, url, page_size, options).withColumn("r", F.from_json("row", row_schema)).select(
        "page_offset", "page_index", "pos", "r.*")


def narrowed_query(query: str, in_stock: bool, folder_href: str | None) -> str:
    """``query`` with conditions that ask the service only for items in stock, or of one folder."""
    options = dict(urllib.parse.parse_qsl(query, keep_blank_values=True))
    asked = options["filter"].split(";") if options.get("filter") else []
    wanted = ["stockMode=positiveOnly"] * in_stock + ([f"productFolder={folder_href}"] if folder_href else [])
    conditions = asked + [c for c in wanted if c not in asked]
    return urllib.parse.urlencode(options | ({"filter": ";".join(conditions)} if conditions else {}))


def scan_assortment(spark: SparkSession, url: str, in_stock: bool = False, folder_href: str | None = None,
                    page_size: int = 1000, **options: str) -> DataFrame:
    """Read the item collection, with ``folder_href``, the link of an item's folder.

    Conditions on ``stock`` and ``folder_href`` reach the service; ``in_stock``
    and ``folder_href`` state them here, for saved pages too.
    """
    rows = raw_rows(spark, url, page_size, options).withColumn("r", F.from_json("row", ASSORTMENT_ROW_SCHEMA))
    if "stock" not in rows.columns:
        rows = rows.withColumns({"stock": F.col("r.stock"), "folder_href": F.col("r.productFolder.meta.href")})
    fields = StructType.fromDDL(ASSORTMENT_ROW_SCHEMA).names
    items = rows.select("page_offset", "page_index", "pos", *["stock" if c == "stock" else f"r.{c}" for c in fields], "folder_href")
    if in_stock:
        items = items.where("stock > 0")
    return items if folder_href is None else items.where(F.col("folder_href") == folder_href)


def scan_stock_report(spark: SparkSession, url: str, **options: str) -> DataFrame:
    """Read the stock report: one row per stocked item with its folder."""
    return scan_collection(spark, url, STOCK_ROW_SCHEMA, **options)


def scan_folders(spark: SparkSession, url: str, **options: str) -> DataFrame:
    """Read the product folders."""
    return scan_collection(spark, url, FOLDER_ROW_SCHEMA, **options)


def scan_entities(spark: SparkSession, url: str, entity_type: str, page_size: int = 1000,
                  **options: str) -> DataFrame:
    """Read any entity collection without a schema: one JSON document per row.

    Columns ``entity_type``, ``pos`` and ``body`` match the landed raw entity
    rows, so the document operators apply unchanged.
    """
    return raw_rows(spark, url, page_size, options).select(F.lit(entity_type).alias("entity_type"), "pos", F.col("row").alias("body"))


def load_saved_scans(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows of several saved collections in one form, each exactly as often as its scan holds it.

    ``folders`` names the saved pages of ``assortment``, ``stock`` (the stock
    report) and ``folder``.  Loading fails before any row is returned when a
    collection is incomplete.  The paths of an item's folder are null but for
    the stock report.
    """
    schemas = {"assortment": ASSORTMENT_ROW_SCHEMA, "stock": STOCK_ROW_SCHEMA, "folder": FOLDER_ROW_SCHEMA}
    loaded = []
    for collection, path in folders.items():
        rows = scan_collection(spark, path, schemas[collection])
        report = collection == "stock"
        text = lambda column: (column if report else F.lit(None)).cast("string")
        held = F.col("folder") if report else F.struct(F.lit("").alias("name"), F.lit("").alias("pathName"))
        loaded.append(rows.select(
            F.lit(collection).alias("collection"), clean_link_id(F.col("meta.href")).alias("item_id"), "name",
            (F.lit(None) if collection == "folder" else F.col("stock")).cast("double").alias("stock"),
            *[text(folder_path(held, mode)).alias(name)
              for name, mode in (("folder_leaf", "leaf"), ("folder_path", "full"), ("folder_path_strict", "strict"))]))
    return functools.reduce(DataFrame.unionByName, loaded)
