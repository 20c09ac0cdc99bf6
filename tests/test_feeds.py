"""Run-by-run feeds: results against SQL, and restarts that neither repeat nor skip runs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import feeds as FE
from shelfwise.session import local_path, new_work_dir
from shelfwise.sources.tables import table_path
from shelfwise.streaming import feeds as FD
from tests.compare import assert_same_rows

CASES = [
    (FE.catalog_change_feed, FE.CATALOG_CHANGE_FEED_SQL),
    (FE.stock_change_stream, FE.STOCK_CHANGE_STREAM_SQL),
    (FE.stock_status_alerts, FE.STOCK_STATUS_ALERTS_SQL),
    (FE.stock_report_history, FE.STOCK_REPORT_HISTORY_SQL),
    (FE.fetch_volume, FE.FETCH_VOLUME_BY_HOUR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), root, sql)


FEEDS = [
    (FD.run_change_feed, FE.CATALOG_CHANGE_FEED_SQL),
    (FD.run_stock_change_stream, FE.STOCK_CHANGE_STREAM_SQL),
    (FD.run_stock_status_alerts, FE.STOCK_STATUS_ALERTS_SQL),
    (FD.run_stock_report_history, FE.STOCK_REPORT_HISTORY_SQL),
]


@pytest.mark.parametrize("runner,sql", FEEDS, ids=["change_feed", "stock_changes", "stock_alerts", "stock_history"])
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)], ids=["in_order", "late"])
def test_restart_gives_the_same_rows(spark, monkeypatch, sf0001, runner, sql, order):
    """Run records arrive as three files, also late ones; the job restarts after each."""
    monkeypatch.setattr(FD, "FULL_STATE_AFTER", 3)
    root = sf0001
    runs = pq.read_table(table_path(root, "scan_runs")).sort_by("run_id")
    parts = [runs.slice(0, 3), runs.slice(3, 4), runs.slice(7)]
    incoming = local_path(new_work_dir(spark, "incoming-runs"))
    os.makedirs(incoming)
    out = new_work_dir(spark, "feed")
    for i in order:
        pq.write_table(parts[i], os.path.join(incoming, f"runs-{i}.parquet"))
        result = runner(spark, root, incoming, out)
    assert_same_rows(result, root, sql)
    again = runner(spark, root, incoming, out)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, result.collect()))


def test_stock_state_grows_with_changes_only(spark, sf0001):
    out = new_work_dir(spark, "feed")
    changes = FD.run_stock_change_stream(spark, sf0001, table_path(sf0001, "scan_runs"), out)
    state = spark.read.parquet(f"{out}/state")
    assert state.count() == changes.count() + state.select("id").distinct().count()
