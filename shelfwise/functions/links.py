"""Entity links.

A link is ``{href, type}``; the id of the linked entity is the text after the
last ``/`` of ``href``.  Stock rows may carry a ``?query`` suffix on the href.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def link_id(href: Column) -> Column:
    """Text after the last ``/`` of ``href``; null when ``href`` is null."""
    return F.substring_index(href, "/", -1)


def clean_link_id(href: Column) -> Column:
    """Like :func:`link_id`, with any ``?query`` suffix removed first."""
    return F.substring_index(F.substring_index(href, "?", 1), "/", -1)
