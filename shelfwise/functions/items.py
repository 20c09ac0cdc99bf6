"""Fields derived from nested item records (characteristics, prices, barcodes).

Arrays are read with ``get`` / ``try_element_at`` so that an empty or null
array yields null instead of an ANSI out-of-bounds error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sale price types the reports keep, as (column name, price type name).
REPORT_PRICE_TYPES = (
    ("price_retail", "Цена розница"),
    ("price_marketplace", "Цена маркетплейс"),
    ("price_small_wholesale", "Цена мелкий опт"),
    ("price_medium_wholesale", "Цена средний опт"),
)

# All seven sale price types of the service, as (column name, price type name).
SALE_PRICE_TYPES = (
    ("retail", "Цена розница"),
    ("with_vat", "Цена с НДС"),
    ("marketplace", "Цена маркетплейс"),
    ("before_discount", "Цена до скидки"),
    ("small_wholesale", "Цена мелкий опт"),
    ("medium_wholesale", "Цена средний опт"),
    ("large_wholesale", "Цена крупный опт"),
)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def first_characteristic(chars: Column, default: str = "base") -> Column:
    """Value of the first characteristic whatever its name; default if none/null."""
    return F.coalesce(F.get(chars, 0).getField("value"), F.lit(default))


def named_characteristic(chars: Column, name: str, default: str | None) -> Column:
    """Value of the first characteristic called ``name``.

    No such characteristic gives ``default``; a match without a value stays null.
    """
    match = F.get(F.filter(chars, lambda c: c.getField("name") == F.lit(name)), 0)
    return F.when(match.isNull(), F.lit(default)).otherwise(match.getField("value"))


def sale_price(prices: Column, type_name: str) -> Column:
    """Last entry of one price type, in major units; a null amount counts as 0.

    Null when the list has no entry of that type.
    """
    last = F.try_element_at(
        F.filter(prices, lambda p: p.getField("priceType").getField("name") == F.lit(type_name)),
        F.lit(-1))
    return F.when(last.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(last.getField("value"), F.lit(0.0)) / 100.0)


def first_sale_price(prices: Column) -> Column:
    """First listed price of any type in major units; 0 for an empty list."""
    return F.coalesce(F.get(prices, 0).getField("value"), F.lit(0.0)) / 100.0


def ean13_summary(barcodes: Column) -> Column:
    """All EAN-13 values joined by ``,``.

    Without any EAN-13 entry, the symbology names (keys) of the first barcode
    are listed instead; a null or empty list gives ``''``.
    """
    with_ean = F.filter(barcodes, lambda m: F.map_contains_key(m, F.lit("ean13")))
    values = F.transform(with_ean, lambda m: F.element_at(m, F.lit("ean13")))
    first_keys = F.array_join(F.map_keys(F.get(barcodes, 0)), ",")
    return (F.when(F.coalesce(F.size(with_ean), F.lit(0)) > 0, F.array_join(values, ","))
            .otherwise(F.coalesce(first_keys, F.lit(""))))


def barcode_digits(barcodes: Column) -> Column:
    """Each entry's EAN-13 reduced to ASCII digits, joined by ``', '``.

    Entries without an EAN-13 leave an empty slot; a null list gives ``''``.
    """
    digits = F.transform(
        barcodes,
        lambda m: F.regexp_replace(F.coalesce(F.try_element_at(m, F.lit("ean13")), F.lit("")),
                                   "[^0-9]", ""))
    return F.coalesce(F.array_join(digits, ", "), F.lit(""))


def folder_path(folder: Column, mode: str = "full") -> Column:
    """Path of a folder.

    ``full``: parent path, ``/``, folder name, nulls as ``''`` (a missing
    folder is ``/``); ``strict``: the same, but null where a part is null;
    ``leaf``: the folder name only.
    """
    if mode == "leaf":
        return folder.getField("name")
    if mode == "strict":
        return F.concat(folder.getField("pathName"), F.lit("/"), folder.getField("name"))
    if mode != "full":
        raise ValueError(f"unknown folder path mode {mode!r}")
    return F.concat(F.coalesce(folder.getField("pathName"), F.lit("")), F.lit("/"),
                    F.coalesce(folder.getField("name"), F.lit("")))
