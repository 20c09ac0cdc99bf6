"""Saved page files of the inventory service: envelopes with a ``rows`` array.

A page is ``{context, meta{href, type, size, limit, offset, nextHref}, rows[]}``.
Files hold one envelope per line (or one per file with ``multi_line``).  The
rows are unwrapped with ``posexplode`` and keep their page offset, their
index within the page and their scan position ``offset + index``.  A page
without ``rows`` contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINK = "STRUCT<meta: STRUCT<href: STRING, type: STRING>>"

# Row schema of assortment pages (products, variants, services, bundles).
ASSORTMENT_ROW_SCHEMA = (
    "meta STRUCT<href: STRING, type: STRING>, id STRING, name STRING, code STRING, article STRING, "
    "externalCode STRING, pathName STRING, "
    f"productFolder {LINK}, variantsCount INT, product {LINK}, "
    "characteristics ARRAY<STRUCT<id: STRING, name: STRING, value: STRING>>, "
    "salePrices ARRAY<STRUCT<value: DOUBLE, priceType: STRUCT<id: STRING, name: STRING>>>, "
    "barcodes ARRAY<MAP<STRING, STRING>>, stock DOUBLE, reserve DOUBLE, inTransit DOUBLE, "
    "quantity DOUBLE, stockDays DOUBLE, archived BOOLEAN, updated STRING"
)

# Row schema of stock report pages: one row per stocked item with its folder.
STOCK_ROW_SCHEMA = (
    "meta STRUCT<href: STRING, type: STRING>, name STRING, code STRING, stock DOUBLE, reserve DOUBLE, "
    "inTransit DOUBLE, quantity DOUBLE, price DOUBLE, salePrice DOUBLE, stockDays DOUBLE, "
    "folder STRUCT<name: STRING, pathName: STRING>"
)

# Row schema of product folder pages.
FOLDER_ROW_SCHEMA = (
    f"id STRING, meta STRUCT<href: STRING, type: STRING>, name STRING, pathName STRING, "
    f"productFolder {LINK}, archived BOOLEAN, updated STRING"
)

PAGE_META = ("STRUCT<href: STRING, type: STRING, size: BIGINT, limit: INT, offset: BIGINT, "
             "nextHref: STRING>")

# Timestamp text format of the service.
SERVICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def envelope_schema(row_schema: str) -> str:
    return f"meta {PAGE_META}, rows ARRAY<STRUCT<{_as_struct_fields(row_schema)}>>"


def _as_struct_fields(row_schema: str) -> str:
    """Turn ``a T, b U`` column DDL into ``a: T, b: U`` struct field DDL."""
    out, depth, field = [], 0, ""
    for ch in row_schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(field)
            field = ""
        else:
            field += ch
    out.append(field)
    fixed = []
    for f in out:
        name, typ = f.strip().split(" ", 1)
        fixed.append(f"{name}: {typ}")
    return ", ".join(fixed)


def read_envelopes(spark: SparkSession, path: str, row_schema: str = ASSORTMENT_ROW_SCHEMA,
                   multi_line: bool = False) -> DataFrame:
    """Unwrap the rows of saved pages under ``path``.

    Columns: any partition columns of the folder layout, ``page_offset``,
    ``page_index`` (0-based), ``pos`` and the row fields.
    """
    pages = (spark.read.schema(envelope_schema(row_schema)).option("multiLine", multi_line)
             .option("mode", "PERMISSIVE").json(path))
    extra = [c for c in pages.columns if c not in ("meta", "rows")]
    rows = pages.select(*extra, F.col("meta.offset").alias("page_offset"),
                        F.posexplode("rows").alias("page_index", "row"))
    return rows.select(*extra, "page_offset", F.col("page_index").cast("int"),
                       (F.col("page_offset") + F.col("page_index")).alias("pos"), "row.*")


def with_service_times(df: DataFrame, columns: tuple[str, ...] = ("updated",)) -> DataFrame:
    """Parse the service's timestamp text columns into TIMESTAMP_NTZ (null if unparsable)."""
    fmt = F.lit(SERVICE_TIME_FORMAT)
    for c in columns:
        if c in df.columns:
            text = F.col(c)
            df = df.withColumn(c, F.when(F.try_to_timestamp(text, fmt).isNotNull(),
                                         F.to_timestamp_ntz(text, fmt)))
    return df
