"""Run selection, row numbers and publishing hold at any size and on reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import ean13_status
from shelfwise.operators.runs import rows_of_runs
from shelfwise.sinks.writers import append_run, write_states
from shelfwise.sources.paged import PagedReader, PageFailed
from shelfwise.sources.state import latest_state_before


def test_exactly_the_given_runs_are_read(spark):
    rows = spark.range(5002).select(F.col("id").alias("run_id"), F.lit("completed").alias("status"))
    assert rows_of_runs(rows, rows, list(range(5001))).count() == 5001


def test_empty_rerun_clears_its_partition(spark, scratch):
    rows = spark.createDataFrame([("a",)], "code STRING")
    append_run(rows, scratch, 1)
    append_run(rows, scratch, 2)
    append_run(rows.limit(0), scratch, 1)
    assert [r.run_id for r in spark.read.parquet(scratch).collect()] == [2]


def test_runs_without_rows_leave_a_state(spark, scratch):
    write_states(spark.createDataFrame([(1, "a", 2.0)], "run_id BIGINT, code STRING, stock DOUBLE"), scratch, [1, 2])
    run, state = latest_state_before(spark, scratch, 3)
    assert run == 2 and state.count() == 0


def test_ean13_with_a_line_break_is_malformed(spark):
    row = spark.sql("SELECT '4006381333931' AS good, concat('4006381333931', '\\n') AS bad").select(
        ean13_status(F.col("good")), ean13_status(F.col("bad"))).first()
    assert tuple(row) == ("valid", "malformed")


class ShortPages:
    """Stands in for a service that returns at most 1,000 rows a page."""

    def __init__(self, options):
        self.size = int(options["rows"])

    def get(self, offset, limit, attempt):
        rows = [{"id": i} for i in range(offset, min(self.size, offset + min(limit, 1000)))]
        return 200, {"meta": {"size": int(self.size)}, "rows": rows}, None


def test_short_pages_lose_no_rows(monkeypatch):
    monkeypatch.setattr(PagedReader, "transport", ShortPages)
    reader = PagedReader({"rows": "5500", "page_size": "2000"})
    assert sorted(r[2] for p in reader.partitions() for r in reader.read(p)) == list(range(5500))


def test_missing_page_folder_fails(tmp_path):
    with pytest.raises((FileNotFoundError, PageFailed)):
        PagedReader({"url": str(tmp_path / "none")}).partitions()
