"""Stock that is missing on one side of a comparison."""

from __future__ import annotations

from shelfwise.operators.diff import label_changes, stock_changed_items


def test_missing_stock_counts_as_zero(spark):
    rows = lambda *data: spark.createDataFrame(data, "code STRING, stock DOUBLE")
    now, before = rows(("a", 5.0), ("b", None), ("c", 0.0), ("d", None)), rows(("a", None), ("b", 3.0), ("c", None), ("d", None))
    assert sorted(r.code for r in stock_changed_items(now, before).collect()) == ["a", "b"]
    assert {r.code: r.change for r in label_changes(now, before).collect()} == {"a": "Stock Changed", "b": "Stock Changed", "c": "", "d": ""}
