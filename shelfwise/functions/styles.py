"""Data rules for report styling: row fills and manual flag states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row fill per change label of the change report.
CHANGE_FILLS = {"New": "C6EFCE", "Disappeared": "FFC7CE", "Stock Changed": "FFEB9C"}

# Row fill per presence mark of the path comparison of stock reports.
PRESENCE_FILLS = {"added": "FFFF00", "removed": "FF0000"}

# Allowed values of the manual flag columns and their cell fills.
MARK_VALUES = {"Да": ("yes", "C6E0B4"), "Нет": ("no", "F4B084")}


def _lookup(c: Column, table: dict[str, str]) -> Column:
    expr = None
    for key, value in table.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(None).cast("string"))


def change_fill(change: Column) -> Column:
    return _lookup(change, CHANGE_FILLS)


def presence_fill(presence: Column) -> Column:
    return _lookup(presence, PRESENCE_FILLS)


def mark_state(value: Column) -> Column:
    """``yes`` / ``no`` for exactly Да / Нет, ``unset`` for null, '' or '-', else ``invalid``."""
    expr = F.when(value.isNull() | value.isin("", "-"), F.lit("unset"))
    for key, (state, _) in MARK_VALUES.items():
        expr = expr.when(value == F.lit(key), F.lit(state))
    return expr.otherwise(F.lit("invalid"))


def mark_fill(state: Column) -> Column:
    return _lookup(state, {state: fill for state, fill in MARK_VALUES.values()})
