"""Catalog and change reports against their SQL statements."""

from __future__ import annotations

import pytest

from shelfwise.plans import catalog as C
from tests.compare import assert_same_rows

CASES = [
    (C.run_catalog_report, C.LATEST_CATALOG_REPORT_SQL),
    (C.run_full_catalog_report, C.LATEST_FULL_CATALOG_REPORT_SQL),
    (C.latest_change_report, C.LATEST_CHANGE_REPORT_SQL),
    (C.change_report_styles, C.CHANGE_REPORT_STYLES_SQL),
    (C.diff_runs, C.FIRST_TO_LAST_RUN_DIFF_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), root, sql)
