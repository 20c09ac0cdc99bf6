"""Publishing jobs and sinks: refusals, names, partitions, state round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs as J
from shelfwise.operators import runs as R
from shelfwise.plans import catalog as C
from shelfwise.session import list_dirs
from shelfwise.sinks.writers import current_table, export_report, replace_table, write_state
from shelfwise.sources.state import read_state
from shelfwise.sources.tables import Tables


def _runs(spark, root):
    t = Tables(spark, root)
    rows = t.scan_runs.orderBy("run_id").collect()
    return rows, R.completed_run_ids(t.scan_runs)


def test_change_report_job_publishes_in_order(spark, sf0001, scratch):
    rows, completed = _runs(spark, sf0001)
    running = [r.run_id for r in rows if r.status == "running"][0]
    with pytest.raises(J.RunNotPublishable):
        J.publish_change_report(spark, sf0001, scratch, running)
    assert list_dirs(spark, scratch) == []
    for run in completed[-2:]:
        result = J.publish_change_report(spark, sf0001, scratch, run)
        assert result["published"]
    assert sorted(list_dirs(spark, f"{scratch}/state")) == [f"run_id={r}" for r in completed[-2:]]
    reports = list_dirs(spark, f"{scratch}/reports")
    assert len(reports) == 2 and all(r.startswith("catalog_change_report_") for r in reports)
    latest = spark.read.parquet(result["report"])
    expected = C.change_report(spark, sf0001, completed[-1], completed[-2])
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, expected.collect()))
    history = spark.read.parquet(f"{scratch}/history")
    assert history.where(F.col("change") == "Disappeared").isEmpty()
    current = current_table(spark, f"{scratch}/current_products")
    assert current.count() == history.where(F.col("run_id") == completed[-1]).count()
    state = read_state(spark, f"{scratch}/state", completed[-1])
    assert state.count() == current.count()


def test_state_keeps_codes_exactly(spark, scratch):
    # Made-up codes: leading zeros, padding, empty text and a missing code.
    rows = [("00042", 1.0), (" 0042 ", 2.0), ("", 3.0), (None, 4.0), ("ё-01,2", 5.0)]
    df = spark.createDataFrame(rows, "code string, stock double")
    write_state(df, f"{scratch}/state", 7)
    back = sorted(map(tuple, read_state(spark, f"{scratch}/state", 7).collect()), key=repr)
    assert back == sorted(rows, key=repr)


def test_empty_report_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "code string, stock double")
    assert export_report(empty, scratch, "catalog_report", dt.datetime(2026, 3, 1, 6, 5, 41)) is None
    assert list_dirs(spark, scratch) == []


def test_documents_quarantine(spark, odd, scratch):
    out = J.land_documents(spark, odd, scratch)
    quarantine = spark.read.parquet(out["quarantine"])
    docs = spark.read.parquet(out["documents"])
    assert quarantine.count() > 0
    assert docs.join(quarantine, ["entity_type", "pos"]).isEmpty()


def test_exports_carry_labels_if_asked(spark, sf0001, scratch):
    path = J.export_catalog_report(spark, sf0001, scratch, labels=True)
    plain = C.run_catalog_report(spark, sf0001)
    report = spark.read.parquet(path)
    assert report.columns[:5] == ["Путь", "Наименование", "Категория", "Код товара", "Порядковый номер"]
    assert report.count() == plain.count()


@pytest.mark.parametrize("where", ["folder", "catalog"])
def test_tables_are_replaced_whole_and_never_by_older_versions(spark, scratch, where):
    target = f"{scratch}/products" if where == "folder" else "replaced_products"
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v INT")
    replace_table(rows(1, 2), target, 5)
    replace_table(rows(3), target, 7)
    replace_table(rows(4), target, 6)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(rows(8, 9).selectExpr("IF(v = 9, raise_error('made to fail'), v) AS v"), target, 8)
    assert [r.v for r in current_table(spark, target).collect()] == [3]
