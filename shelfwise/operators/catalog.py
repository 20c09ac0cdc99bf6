"""Flat catalog reports built from one run's item snapshot.

The report keeps products that have variants and the variants themselves.  A
variant carries no folder path of its own and inherits the path of its parent
product *from the same scan*; that lookup is an equi-join of variants to the
run's variant-bearing products on the parent id.  Products never go through
that join (their key would be null), which keeps null keys out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.items import (
    REPORT_PRICE_TYPES, ean13_summary, first_characteristic, sale_price, zero_if_null)
from shelfwise.functions.links import link_id
from shelfwise.operators.snapshots import first_per_key

REPORT_COLUMNS = (
    "path", "name", "category", "code", "seq_no", "in_placement_plan",
    "photo_on_server", "stock_days", "stock", "id", "ean13",
    "price_retail", "price_marketplace", "price_small_wholesale",
    "price_medium_wholesale",
)

# Column labels of the exported report, in report order.
REPORT_LABELS = {
    "path": "Путь",
    "name": "Наименование",
    "category": "Категория",
    "code": "Код товара",
    "seq_no": "Порядковый номер",
    "in_placement_plan": "Включено в план размещения",
    "photo_on_server": "Фото на серевере",
    "stock_days": "Дней на складе",
    "stock": "Остаток",
    "id": "ID",
    "ean13": "EAN13",
    "price_retail": "Цена розница",
    "price_marketplace": "Цена маркетплейс",
    "price_small_wholesale": "Цена мелкий опт",
    "price_medium_wholesale": "Цена средний опт",
    "change": "Change",
}


def is_variant() -> Column:
    return F.col("meta.type") == "variant"


def report_prices(prices: Column | None = None) -> list[Column]:
    prices = F.col("salePrices") if prices is None else prices
    return [sale_price(prices, type_name).alias(name) for name, type_name in REPORT_PRICE_TYPES]


def manual_columns() -> list[Column]:
    """The three manual-entry columns of the report layout."""
    return [F.lit(None).cast("int").alias("seq_no"),
            F.lit("-").alias("in_placement_plan"),
            F.lit("-").alias("photo_on_server")]


def variant_parents(run_rows: DataFrame) -> DataFrame:
    """The run's products with ``variantsCount > 0``, one per id (smallest pos)."""
    return first_per_key(run_rows.where(F.col("variantsCount") > 0), ["id"])


def inherit_variant_paths(snapshot: DataFrame, parents: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``path``: a variant's parent path from the same scan, else its own.

    ``parents`` are the run's variant-bearing products; a variant whose parent
    is not among them gets ``''``.  ``by`` names columns (such as ``run_id``)
    that parent and variant must share when several runs are processed at once.
    """
    parents = parents.select(*by, F.col("id").alias("_parent_id"), F.col("pathName").alias("_parent_path"))
    variants = (snapshot.where(is_variant())
                .withColumn("_parent_id", link_id(F.col("product.meta.href")))
                .join(parents, [*by, "_parent_id"], "left")
                .withColumn("path", F.coalesce(F.col("_parent_path"), F.lit("")))
                .drop("_parent_id", "_parent_path"))
    others = (snapshot.where(~is_variant() | F.col("meta.type").isNull())
              .withColumn("path", F.coalesce(F.col("pathName"), F.lit(""))))
    return others.unionByName(variants)


def report_fields(df: DataFrame, extra: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """Project an item row (with ``path``) to ``by``, the report columns, ``extra``, ``pos``."""
    return df.select(
        *by, "path", "name",
        first_characteristic(F.col("characteristics")).alias("category"),
        "code", *manual_columns(),
        zero_if_null(F.col("stockDays")).alias("stock_days"),
        zero_if_null(F.col("stock")).alias("stock"),
        "id",
        ean13_summary(F.col("barcodes")).alias("ean13"),
        *report_prices(),
        *extra,
        "pos")


def catalog_report(run_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Catalog report of one run's assortment rows (or of several, ``by=("run_id",)``).

    Rows: products with ``variantsCount > 0`` and variants, then one per id
    (smallest pos).  Columns: ``by``, the report layout plus ``pos``.
    """
    rows = first_per_key(run_rows.where((F.col("variantsCount") > 0) | is_variant()), [*by, "id"])
    return report_fields(inherit_variant_paths(rows, rows.where(F.col("variantsCount") > 0), by), by=by)


def full_catalog_report(run_rows: DataFrame) -> DataFrame:
    """Catalog report over every item type, with ``kind`` = ``meta.type``."""
    snapshot = first_per_key(run_rows, ["id"])
    rows = inherit_variant_paths(snapshot, variant_parents(run_rows)).withColumn("kind", F.col("meta.type"))
    return report_fields(rows, extra=("kind",)).select(
        "path", "name", "category", "code", "stock_days", "stock", "id", "ean13",
        "price_retail", "price_marketplace", "price_small_wholesale",
        "price_medium_wholesale", "kind", "pos")


def labelled(df: DataFrame, labels: dict[str, str] = REPORT_LABELS) -> DataFrame:
    """Rename report columns to their export labels (others unchanged)."""
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
