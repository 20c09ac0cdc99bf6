"""Raw entity documents (orders, shipments, payments, counterparties ...).

Each landed row holds one JSON document as text.  A body is usable when it
is a valid JSON object; it is parsed once into a ``VARIANT`` and typed fields
are read with ``try_variant_get``, so a field of an unexpected type becomes
null instead of failing the row.  Repeated landings of one document (same
``entity_type`` and ``pos``) are copies and collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.links import link_id

POSITION_TYPE = (
    "array<struct<assortment: struct<meta: struct<href: string, type: string>>, "
    "quantity: double, price: double, discount: double, vat: double>>"
)

MOMENT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as JSON and its outermost value is an object."""
    return F.try_parse_json(body).isNotNull() & F.json_object_keys(body).isNotNull()


def field(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", type_name)


def parse_moment(text: Column) -> Column:
    """Service time text as TIMESTAMP_NTZ, null when it does not parse.

    Parsed straight to a zone-less timestamp (the wall clock is kept in any
    session time zone); the guard keeps ANSI mode from failing on bad text.
    """
    fmt = F.lit(MOMENT_FORMAT)
    return F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))


def valid_documents(entity_rows: DataFrame) -> DataFrame:
    """One row per (entity_type, pos) whose body is a JSON object, with ``doc``."""
    return (entity_rows.dropDuplicates(["entity_type", "pos"])
            .where(is_json_object(F.col("body")))
            .withColumn("doc", F.try_parse_json("body")))


def invalid_documents(entity_rows: DataFrame) -> DataFrame:
    """One row per (entity_type, pos) whose body is not a JSON object."""
    return (entity_rows.dropDuplicates(["entity_type", "pos"])
            .where(~is_json_object(F.col("body"))))


def document_fields(docs: DataFrame) -> DataFrame:
    """Common typed fields of parsed documents."""
    v = F.col("doc")
    moment = field(v, "moment", "string")
    return docs.select(
        "entity_type", "pos", "run_id",
        field(v, "id", "string").alias("entity_id"),
        field(v, "name", "string").alias("name"),
        parse_moment(moment).alias("moment"),
        (field(v, "sum", "double") / 100.0).alias("total"),
        field(v, "applicable", "boolean").alias("applicable"),
        link_id(field(v, "agent.meta.href", "string")).alias("agent_id"),
        field(v, "state.name", "string").alias("status"),
        field(v, "inn", "string").alias("inn"),
        F.coalesce(F.size(field(v, "positions.rows", POSITION_TYPE)), F.lit(0)).alias("position_count"),
        F.size(F.json_object_keys("body")).alias("key_count"))


def posted_documents(entity_rows: DataFrame, *entity_types: str) -> DataFrame:
    """Valid documents of the given types that count (``applicable`` is not false), with their ``moment``."""
    docs = valid_documents(entity_rows.where(F.col("entity_type").isin(*entity_types)))
    return (docs.where(F.coalesce(field(F.col("doc"), "applicable", "boolean"), F.lit(True)))
            .withColumn("moment", parse_moment(field(F.col("doc"), "moment", "string"))))


def document_lines(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per position line of every document that has position lines.

    ``keep`` names columns of ``docs`` that each line repeats, after its own.
    """
    rows = field(F.col("doc"), "positions.rows", POSITION_TYPE)
    lines = docs.select("entity_type", field(F.col("doc"), "id", "string").alias("document_id"), *keep,
                        F.posexplode(rows).alias("i", "line"))
    price = F.col("line.price") / 100.0
    return lines.select(
        "entity_type", "document_id", (F.col("i") + 1).cast("int").alias("line_no"),
        link_id(F.col("line.assortment.meta.href")).alias("item_id"),
        F.col("line.assortment.meta.type").alias("item_type"),
        F.col("line.quantity").alias("quantity"), price.alias("price"),
        F.col("line.discount").alias("discount"), F.col("line.vat").alias("vat"),
        (F.col("line.quantity") * price * (1 - F.col("line.discount") / 100.0)).alias("line_total"), *keep)


def top_level_columns(docs: DataFrame) -> list[str]:
    """Distinct top-level keys across documents, sorted (a small set)."""
    keys = docs.select(F.explode(F.json_object_keys("body")).alias("k")).distinct().orderBy("k")
    return [r.k for r in keys.collect()]


def export_documents(docs: DataFrame) -> DataFrame:
    """One column per top-level key seen in any document; nested values kept whole.

    Values are JSON text for objects and arrays and plain text for scalars.
    """
    keys = top_level_columns(docs)
    m = F.from_json(F.col("body"), "map<string, string>")
    return docs.select("pos", *[F.element_at(m, F.lit(k)).alias(k) for k in keys])
