"""Column expressions: every function takes and returns a ``Column``.

They compile to built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from shelfwise.functions.links import clean_link_id, link_id
from shelfwise.functions.items import (
    REPORT_PRICE_TYPES, SALE_PRICE_TYPES, barcode_digits, ean13_summary,
    first_characteristic, first_sale_price, folder_path, named_characteristic,
    sale_price, zero_if_null)
from shelfwise.functions.text import ean13_status, normalize_name, run_label
from shelfwise.functions.styles import (
    CHANGE_FILLS, PRESENCE_FILLS, change_fill, mark_fill, mark_state, presence_fill)

__all__ = [
    "clean_link_id", "link_id", "REPORT_PRICE_TYPES", "SALE_PRICE_TYPES",
    "barcode_digits", "ean13_summary", "first_characteristic", "first_sale_price",
    "folder_path", "named_characteristic", "sale_price", "zero_if_null",
    "ean13_status", "normalize_name", "run_label", "CHANGE_FILLS", "PRESENCE_FILLS",
    "change_fill", "mark_fill", "mark_state", "presence_fill",
]
