"""Keeps callers' columns out of the way of those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def with_own_columns(docs: DataFrame, added: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone, although ``change`` adds columns named ``added``.

    Columns of ``docs`` with such names are set aside meanwhile.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    changed = change(docs.withColumnsRenamed(aside)).drop(*added)
    return changed.withColumnsRenamed({new: old for old, new in aside.items()}).select(*[f"`{c}`" for c in docs.columns])
